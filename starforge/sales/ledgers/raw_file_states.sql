-- Each raw file, and what the silver ledger knows of its version and of its path.
-- uses: ledger_consolidate
WITH entries AS (SELECT * FROM ledger_consolidate WHERE stage = 'from-rawdata-to-silver'),
files AS (
    SELECT file_path, file_path || strftime(modified_at, '_%Y%m%d%H%M%S') AS file_id, modified_at,
           octet_length(content) AS size_bytes, regexp_matches(file_path, 'orders|order_details') AS tracked
    FROM bucket_files WHERE file_path LIKE 'raw/%.csv'
)
SELECT *, file_id IN (SELECT file_id FROM entries) AS seen,
       file_path IN (SELECT file_id[:-16] FROM entries WHERE regexp_matches(file_id, '_\d{14}$'))
           AS known_path
FROM files
