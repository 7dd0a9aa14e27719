-- uses: customer_activity
SELECT customer_id, recency_days, order_count, exact_revenue::DOUBLE AS revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY exact_revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM customer_activity
