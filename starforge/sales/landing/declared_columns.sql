-- The columns that each kind of delimited file should have, by path prefix.
WITH feeds(prefix, table_name) AS (
    VALUES ('drop/products/', 'oltp_products'), ('raw/orders', 'oltp_orders'),
           ('raw/order_details', 'oltp_order_details'), ('raw/products', 'oltp_products'),
           ('raw/customers', 'oltp_customers')
)
SELECT prefix, column_name, ordinal_position AS place, data_type
FROM feeds JOIN information_schema.columns USING (table_name)
