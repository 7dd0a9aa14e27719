-- uses: ledger_consolidate
WITH sent AS (
    SELECT run_at, table_name, file_path || strftime(modified_at, '_%Y%m%d%H%M%S') AS id
    FROM (SELECT run_at, 'fato_pedidos' AS table_name, file_path, modified_at FROM silver_fact_rows
          UNION ALL SELECT run_at, dim_name, file_path, modified_at FROM silver_dim_rows)
)
SELECT run_at, table_name, count(DISTINCT id) AS files, count(DISTINCT file_id) AS recorded_files,
       count(*) FILTER (file_id IS NULL) AS pending_rows,
       CASE recorded_files WHEN files THEN 'done' WHEN 0 THEN 'pending' ELSE 'partial' END AS state
FROM sent LEFT JOIN ledger_consolidate ON file_id = id AND stage = 'from-silver-to-gold'
GROUP BY run_at, table_name
