-- uses: checked_fact_rows
WITH loads AS (
    SELECT run_at, order_date, count(*) AS received, count(missing_dimensions) AS rejected,
           received - rejected AS inserted
    FROM checked_fact_rows GROUP BY run_at, order_date
), with_earlier AS (
    SELECT *, coalesce((SELECT arg_max(e.inserted, e.run_at) FROM loads e
                        WHERE e.order_date IS NOT DISTINCT FROM l.order_date
                          AND e.run_at < l.run_at AND e.inserted > 0), 0) AS rows_before
    FROM loads l
)
SELECT *, CASE WHEN inserted > 0 THEN rows_before ELSE 0 END AS deleted,
       rows_before - deleted + inserted AS rows_after
FROM with_earlier
