WITH steps AS (
    SELECT *, lag(run_at) OVER (PARTITION BY order_date ORDER BY run_at) AS previous_run_at
    FROM (SELECT DISTINCT order_date, run_at FROM silver_fact_rows)
)
SELECT s.*, order_id, product_id, shipped_date, unit_price, quantity, discount,
       count(*) FILTER (f.run_at = s.run_at) - count(*) FILTER (f.run_at < s.run_at) AS delta
FROM steps s
JOIN silver_fact_rows f
    ON f.order_date IS NOT DISTINCT FROM s.order_date AND f.run_at IN (s.run_at, s.previous_run_at)
WHERE s.previous_run_at IS NOT NULL
GROUP BY ALL HAVING delta <> 0
