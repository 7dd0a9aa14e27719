SELECT * REPLACE (
    nullif(customer_id, '') AS customer_id, nullif(ship_address, '') AS ship_address,
    nullif(ship_city, '') AS ship_city, nullif(ship_postal_code, '') AS ship_postal_code,
    nullif(ship_country, '') AS ship_country)
FROM oltp_orders o WHERE NOT regexp_matches(o::VARCHAR, '[^\x00-\xFF]')
