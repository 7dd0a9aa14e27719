-- uses: ledger_consolidate
SELECT * FROM (
    SELECT file_path || strftime(modified_at, '_%Y%m%d%H%M%S') AS file_id, run_at,
           * EXCLUDE (run_at, file_path, modified_at)
    FROM silver_fact_rows)
WHERE file_id NOT IN (SELECT file_id FROM ledger_consolidate WHERE stage = 'from-silver-to-gold')
