WITH lines AS (
    SELECT split_part(file_path, '/', 2) AS stage, modified_at,
           unnest(regexp_split_to_array(decode(content), '\r?\n')[2:]) AS file_id
    FROM bucket_files WHERE file_path LIKE 'ledger/%/%.csv'
), entries AS (
    SELECT stage, file_id, count(*) AS entries, min(modified_at) AS first_recorded_at,
           try_strptime(regexp_extract(file_id, '_(\d{14})$', 1), '%Y%m%d%H%M%S') AS source_modified_at
    FROM lines WHERE file_id <> '' GROUP BY stage, file_id
)
SELECT stage, file_id, CASE WHEN source_modified_at IS NOT NULL THEN file_id[:-16] END AS source_path,
       source_modified_at, entries, first_recorded_at, strftime(first_recorded_at, '%Y%m%d %H%M%S') AS run_id
FROM entries
