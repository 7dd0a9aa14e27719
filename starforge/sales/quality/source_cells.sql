-- Every value of the source tables as text, with its table, its row's first column and its column.
WITH cells(table_name, row_key, cell) AS (
    SELECT 'orders', order_id::VARCHAR, to_json(t) FROM oltp_orders t
    UNION ALL SELECT 'order_details', order_id, to_json(t) FROM oltp_order_details t
    UNION ALL SELECT 'customers', customer_id, to_json(t) FROM oltp_customers t
    UNION ALL SELECT 'products', product_id, to_json(t) FROM oltp_products t
    UNION ALL SELECT 'suppliers', supplier_id, to_json(t) FROM oltp_suppliers t
    UNION ALL SELECT 'employees', employee_id, to_json(t) FROM oltp_employees t
    UNION ALL SELECT 'shippers', shipper_id, to_json(t) FROM oltp_shippers t
    UNION ALL SELECT 'categories', category_id, to_json(t) FROM oltp_categories t
)
SELECT table_name, row_key, unnest(json_keys(cell)) AS column_name,
       unnest(json_extract_string(cell, '$.*')) AS text
FROM cells
