SELECT order_id, ship_country, ship_city, ship_postal_code,
       dense_rank() OVER (ORDER BY ship_country NULLS LAST, ship_city NULLS LAST, ship_postal_code NULLS LAST)
           AS destination_key
FROM oltp_orders
