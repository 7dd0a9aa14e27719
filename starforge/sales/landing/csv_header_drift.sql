-- uses: file_lines, declared_columns
WITH headers AS (
    SELECT f.file_path, coalesce(h.fields, []) AS found, d.declared
    FROM bucket_files f
    JOIN (SELECT prefix, list(column_name ORDER BY place) AS declared FROM declared_columns GROUP BY 1) d
        ON starts_with(f.file_path, d.prefix) AND ends_with(f.file_path, '.csv')
    LEFT JOIN file_lines h ON h.file_path = f.file_path AND h.record_no = 0
)
SELECT file_path,
       coalesce(array_to_string(list_sort([n FOR n IN declared IF n NOT IN found]), ','), '')
           AS missing_columns,
       coalesce(array_to_string(list_sort([n FOR n IN list_distinct(found) IF n NOT IN declared]), ','), '')
           AS extra_columns,
       [n FOR n IN declared IF n IN found] <> [n FOR n IN found IF n IN declared] AS reordered
FROM headers
