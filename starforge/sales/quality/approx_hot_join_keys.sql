WITH uses(join_column, key_value) AS (
    SELECT 'order_details.order_id', order_id::VARCHAR FROM oltp_order_details
    UNION ALL SELECT 'order_details.product_id', product_id FROM oltp_order_details
    UNION ALL SELECT 'orders.customer_id', customer_id FROM oltp_orders
    UNION ALL SELECT 'orders.employee_id', employee_id FROM oltp_orders
    UNION ALL SELECT 'orders.ship_via', ship_via FROM oltp_orders
)
SELECT join_column, key_value, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY join_column))::BIGINT AS table_rows
FROM uses GROUP BY join_column, key_value QUALIFY estimated_rows * 100 >= table_rows
