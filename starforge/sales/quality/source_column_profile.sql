-- uses: source_cells
WITH declared AS (
    SELECT table_name[6:] AS table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns c WHERE starts_with(c.table_name, 'oltp_')
)
SELECT table_name, column_name, count(row_key) AS row_count, count(row_key) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (text = '') END AS empty_count,
       CASE WHEN is_text THEN count(*) FILTER (text LIKE ' %' OR text LIKE '% ') END AS padded_count,
       CASE WHEN is_text THEN count(*) FILTER (regexp_matches(text, '[;"\r\n]')) END AS quoted_count,
       CASE WHEN is_text THEN max(length(text)) END AS max_length
FROM declared LEFT JOIN source_cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
