-- uses: used_keys, keyed_deliveries, gold_dimensions_load
WITH files AS (
    SELECT run_at, file_path, modified_at FROM silver_fact_rows
    UNION SELECT run_at, file_path, modified_at FROM silver_dim_rows
), runs AS (SELECT DISTINCT run_at AS now FROM files),
accepted AS (
    SELECT u.row_no, u.run_at, u.order_date, sum(m.surrogate_key) AS key_sum
    FROM used_keys u
    JOIN gold_dimensions_load m ON m.dim_name = u.dim_name AND m.natural_key IS NOT DISTINCT FROM u.natural_key
    WHERE u.known_at <= u.run_at GROUP BY ALL HAVING count(*) = 6
), stored AS (
    SELECT * FROM runs LEFT JOIN accepted ON run_at <= now
    QUALIFY run_at IS NOT DISTINCT FROM max(run_at) OVER (PARTITION BY now, order_date)
)
SELECT now AS run_at,
       (SELECT count(DISTINCT (dim_name, natural_key))
        FROM keyed_deliveries d WHERE d.run_at <= now) AS members,
       count(row_no) AS fact_rows, count(*) FILTER (stored.run_at = now) AS loaded_rows,
       coalesce(sum(key_sum), 0)::BIGINT AS key_sum,
       (SELECT count(DISTINCT (file_path, modified_at)) FROM files f WHERE f.run_at <= now) AS ledger_files
FROM stored GROUP BY now
