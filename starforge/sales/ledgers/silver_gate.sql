-- uses: raw_file_states
SELECT coalesce(folder, '*') AS scope, count(*) AS files, count(*) FILTER (tracked) AS tracked_files,
       count(*) FILTER (tracked AND seen) AS seen_files,
       tracked_files > 0 AND seen_files = 0 AS run_all_new, tracked_files > seen_files AS run_any_new
FROM (SELECT *, regexp_replace(file_path, '/[^/]*$', '') AS folder FROM raw_file_states)
GROUP BY ROLLUP (folder)
