-- Each order's distinct products.
SELECT DISTINCT order_id, product_id
FROM oltp_order_details SEMI JOIN oltp_orders USING (order_id) WHERE product_id IS NOT NULL
