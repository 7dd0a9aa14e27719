-- uses: sold_lines, order_days
WITH grid AS (
    SELECT category_id, unnest((SELECT list(calendar_date) FROM order_days)) AS calendar_date
    FROM (SELECT DISTINCT category_id FROM sold_lines WHERE order_date IS NOT NULL)
), daily AS (
    SELECT g.*, coalesce(sum(l.revenue), 0) AS revenue
    FROM grid g
    LEFT JOIN sold_lines l ON l.category_id IS NOT DISTINCT FROM g.category_id AND l.order_date = calendar_date
    GROUP BY ALL
)
SELECT *,
       avg(revenue) OVER (PARTITION BY category_id ORDER BY calendar_date ROWS 6 PRECEDING) AS average_7_days,
       sum(revenue) OVER (PARTITION BY category_id, year(calendar_date) ORDER BY calendar_date) AS year_to_date
FROM daily
