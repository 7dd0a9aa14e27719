-- uses: checked_fact_rows
WITH loads AS (
    SELECT order_date AS d, run_at AS dtcarga, count(*) AS fact_rows, count(DISTINCT customer_id) AS customers
    FROM checked_fact_rows WHERE missing_dimensions IS NULL AND order_date IS NOT NULL GROUP BY ALL
), stored AS (
    FROM (SELECT run_at FROM silver_fact_rows UNION SELECT run_at FROM silver_dim_rows)
    JOIN loads ON dtcarga <= run_at
    QUALIFY dtcarga = max(dtcarga) OVER (PARTITION BY run_at, d)
), days AS (
    SELECT run_at, unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM stored GROUP BY run_at
)
SELECT run_at, d AS calendar_date, year(d) AS year, month(d) AS month, day(d) AS day,
       dayofweek(d) + 1 AS day_of_week, quarter(d) AS quarter, strftime(d, '%U')::BIGINT AS week,
       dayofyear(d) AS day_of_year, make_date(year(d), month(d), 1) AS first_day_of_month,
       make_date(year(d), quarter(d) * 3 - 2, 1) AS first_day_of_quarter,
       make_date(year(d), 1, 1) AS first_day_of_year, d + (7 - isodow(d))::INT AS week_ending_on,
       coalesce(fact_rows, 0) AS fact_rows, coalesce(customers, 0) AS customers, dtcarga
FROM days LEFT JOIN stored USING (run_at, d)
