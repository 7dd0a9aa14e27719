SELECT order_id, order_date, customer_id, product_id, unit_price, quantity, discount
FROM oltp_orders o LEFT JOIN oltp_order_details USING (order_id)
WHERE NOT EXISTS (FROM silver_fact_rows s WHERE s.order_date IS NOT DISTINCT FROM o.order_date)
