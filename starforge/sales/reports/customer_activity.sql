-- Per customer with a dated order: days since the last one, their number, and their revenue.
-- uses: order_totals
SELECT customer_id, ((SELECT max(order_date) FROM oltp_orders) - max(order_date))::INT AS recency_days,
       count(*) AS order_count, sum(exact_revenue) AS exact_revenue
FROM order_totals WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
