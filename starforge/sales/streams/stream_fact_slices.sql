SELECT * EXCLUDE (run_at, file_path, modified_at), run_at AS dtcarga
FROM silver_fact_rows QUALIFY run_at = max(run_at) OVER (PARTITION BY order_date)
