-- uses: calendar_dimension, order_totals
WITH weeks AS (
    SELECT year::INT AS year, week::INT AS week, count(DISTINCT calendar_date)::INT AS days,
           count(order_id) AS order_count, coalesce(sum(revenue), 0) AS revenue
    FROM calendar_dimension LEFT JOIN order_totals ON order_date = calendar_date GROUP BY 1, 2
)
SELECT w.*, p.revenue AS previous_revenue, w.revenue / nullif(p.revenue, 0) AS ratio
FROM weeks w LEFT JOIN weeks p ON p.year = w.year - 1 AND p.week = w.week
