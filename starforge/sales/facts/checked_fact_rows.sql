-- Each recorded fact row with the dimensions that lacked its key at its run; null if none did.
-- uses: used_keys
SELECT * EXCLUDE (row_no)
FROM (SELECT run_at, * EXCLUDE (run_at, file_path, modified_at, dim_name, natural_key, known_at),
             string_agg(dim_name, ',' ORDER BY dim_name) FILTER (known_at IS NULL OR known_at > run_at)
                 AS missing_dimensions
      FROM used_keys GROUP BY ALL)
