-- uses: used_keys
WITH judged AS (
    SELECT order_date, run_at, bool_or(known_at IS NULL OR known_at > run_at) AS rejected,
           bool_and(known_at IS NOT NULL) AS known_now
    FROM used_keys GROUP BY row_no, order_date, run_at
), loads AS (
    SELECT order_date, run_at, count(*) AS received, count(*) FILTER (rejected) AS rejected,
           count(*) FILTER (rejected AND known_now) AS recoverable
    FROM judged GROUP BY order_date, run_at
)
SELECT * FROM loads QUALIFY run_at = max(run_at) OVER (PARTITION BY order_date) AND recoverable > 0
