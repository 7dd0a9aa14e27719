-- Each order with the totals of its lines, 0 without any.
-- uses: sold_lines
SELECT o.*, count(l.order_id) AS line_count, count(DISTINCT l.product_id) AS product_count,
       coalesce(sum(l.quantity), 0)::BIGINT AS quantity, coalesce(sum(l.revenue), 0) AS revenue,
       coalesce(sum(l.exact_revenue), 0) AS exact_revenue
FROM oltp_orders o
LEFT JOIN sold_lines l ON l.order_id = o.order_id
GROUP BY ALL
