-- The unquoted fields of each record of the delimited files. Record 0 is the header.
WITH texts AS (
    SELECT file_path, modified_at,
           CASE WHEN starts_with(file_path, 'drop/') THEN ltrim(decode(content), chr(65279))
                ELSE array_to_string(
                    [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], '')
           END AS text
    FROM bucket_files
    WHERE regexp_matches(file_path, '^(raw|drop)/.*\.csv$')
), listed AS (
    SELECT file_path, modified_at, regexp_extract_all(text, '(?:"[^"]*"|[^"\r\n])+') AS lines FROM texts
), numbered AS (
    SELECT file_path, modified_at, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
    FROM listed
)
SELECT file_path, modified_at, record_no,
       [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ';', '((?:"[^"]*"|[^";])*);', 1)] AS fields
FROM numbered
