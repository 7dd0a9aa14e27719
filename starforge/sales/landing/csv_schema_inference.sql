-- uses: file_lines
WITH cells AS (
    SELECT h.file_path, r.record_no, unnest(h.fields) AS column_name, unnest(r.fields) AS text
    FROM file_lines h
    JOIN file_lines r ON r.file_path = h.file_path AND h.record_no = 0 AND len(r.fields) = len(h.fields)
), valued AS (
    SELECT *, CASE WHEN record_no > 0 THEN nullif(text, '') END AS v FROM cells
)
SELECT regexp_replace(file_path, '/[^/]*$', '') AS folder, column_name,
       count(DISTINCT file_path) AS files, count(v) AS filled,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN bool_and(length(v) = 10) AND count(try_strptime(v, '%Y-%m-%d')) = count(v) THEN 'date'
            WHEN bool_or(regexp_matches(v, '^0\d')) THEN 'string'
            WHEN bool_and(regexp_full_match(v, '-?\d{1,18}(\.0)?')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '-?\d+(\.\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM valued GROUP BY 1, 2
