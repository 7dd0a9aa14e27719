-- uses: source_cells
WITH coded AS (
    SELECT *, [unicode(c) FOR c IN regexp_extract_all(text, '(?s).')] AS points
    FROM source_cells WHERE regexp_matches(text, '[^\x00-\x7F]')
), offending AS (
    SELECT *, [point FOR point IN points IF point > 255] AS bad FROM coded
)
SELECT table_name, row_key, column_name, len(bad) AS bad_chars,
       list_position(points, bad[1])::BIGINT AS first_position, bad[1]::BIGINT AS first_code_point
FROM offending WHERE len(bad) > 0
