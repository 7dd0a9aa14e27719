-- Each line that has an order, with the order's columns, its category and its revenue.
SELECT o.*, d.product_id, p.category_id, coalesce(d.quantity, 0) AS quantity,
       coalesce(d.unit_price, 0) * coalesce(d.quantity, 0) * (1 - coalesce(d.discount, 0)) AS revenue,
       coalesce(d.unit_price, 0)::DECIMAL(12, 2) * coalesce(d.quantity, 0)
           * (1 - coalesce(d.discount, 0)::DECIMAL(6, 2)) AS exact_revenue
FROM oltp_order_details d
JOIN oltp_orders o ON o.order_id = d.order_id
LEFT JOIN oltp_products p ON p.product_id = d.product_id
