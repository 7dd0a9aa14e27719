-- uses: keyed_deliveries
SELECT run_at, dim_name, natural_key, count(*) AS row_count,
       count(DISTINCT tracked || untracked) AS versions, max(row_id) AS winning_row_id
FROM keyed_deliveries GROUP BY ALL HAVING versions > 1
