WITH source_rows(table_name, text) AS (
    SELECT 'customers', t::VARCHAR FROM oltp_customers t
    UNION ALL SELECT 'employees', t::VARCHAR FROM oltp_employees t
    UNION ALL SELECT 'categories', t::VARCHAR FROM oltp_categories t
    UNION ALL SELECT 'products', t::VARCHAR FROM oltp_products t
    UNION ALL SELECT 'suppliers', t::VARCHAR FROM oltp_suppliers t
    UNION ALL SELECT 'orders', t::VARCHAR FROM oltp_orders t
    UNION ALL SELECT 'shippers', t::VARCHAR FROM oltp_shippers t
    UNION ALL SELECT 'order_details', t::VARCHAR FROM oltp_order_details t
), counts AS (
    SELECT table_name, count(text) AS n, count(*) FILTER (regexp_matches(text, '[^\x00-\xFF]')) AS bad
    FROM (SELECT unnest(['customers', 'employees', 'categories', 'products', 'suppliers', 'orders',
                         'shippers', 'region', 'territories', 'order_details']) AS table_name)
    LEFT JOIN source_rows USING (table_name) GROUP BY 1
)
SELECT table_name,
       CASE WHEN table_name IN ('region', 'territories') THEN 'absent' WHEN n = 0 THEN 'empty'
            WHEN bad > 0 THEN 'unencodable' ELSE 'landed' END AS status,
       n AS source_rows, bad AS unencodable_rows, CASE WHEN bad = 0 THEN n ELSE 0 END AS landed_rows
FROM counts
