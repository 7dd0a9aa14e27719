-- uses: raw_file_states
SELECT file_path, file_id, modified_at, size_bytes,
       CASE WHEN known_path THEN 'rewritten' ELSE 'new' END AS state, tracked
FROM raw_file_states WHERE NOT seen
