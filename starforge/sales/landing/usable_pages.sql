-- The responses with status 200 whose body is a JSON object with a data array.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM api_pages WHERE http_status = 200
)
SELECT response_id, pull_id, page_no, fetched_at, json_extract(doc, '$.data[*]') AS records,
       try_cast(regexp_extract(json_extract(doc, '$.admpages.total_pages')::VARCHAR, '^"?(\d+)"?$', 1) AS INT)
           AS total_pages
FROM parsed WHERE json_type(doc, '$.data') = 'ARRAY'
