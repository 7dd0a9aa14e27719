-- Each record of a file with a declared schema: its values by column name, and its fault if any.
-- uses: file_lines, declared_columns
WITH cells AS (
    SELECT r.file_path, r.modified_at, r.record_no, d.*, len(r.fields) = len(h.fields) AS whole,
           nullif(r.fields[list_position(h.fields, d.column_name)], '') AS text
    FROM file_lines r
    JOIN file_lines h ON h.file_path = r.file_path AND h.record_no = 0 AND r.record_no > 0
    JOIN declared_columns d ON starts_with(r.file_path, d.prefix)
), judged AS (
    SELECT *, CASE data_type
                  WHEN 'BIGINT' THEN regexp_full_match(text, '-?\d+(\.0)?')
                  WHEN 'DOUBLE' THEN regexp_full_match(text, '-?\d+(\.\d+)?')
                  WHEN 'DATE' THEN length(text) = 10 AND try_strptime(text, '%Y-%m-%d') IS NOT NULL
              END AS fits
    FROM cells
), records AS (
    SELECT prefix, file_path, modified_at, record_no, whole, map(list(column_name), list(text)) AS cell,
           arg_min(column_name, place) FILTER (text IS NOT NULL AND NOT fits) AS misfit,
           arg_min(column_name, place) FILTER (regexp_matches(text, '[^\x00-\xFF]')) AS beyond
    FROM judged GROUP BY ALL
)
SELECT prefix, file_path, modified_at, record_no, cell,
       CASE WHEN NOT whole THEN 'field_count' WHEN misfit IS NOT NULL THEN 'bad_value'
            WHEN beyond IS NOT NULL THEN 'unencodable' END AS reason,
       CASE WHEN whole THEN coalesce(misfit, beyond) END AS column_name
FROM records
