-- The last usable response of each page within the count that its pull's first page announces.
-- uses: usable_pages
WITH latest AS (
    SELECT * FROM usable_pages QUALIFY response_id = max(response_id) OVER (PARTITION BY pull_id, page_no)
)
SELECT p.pull_id, p.response_id, one.total_pages, count(*) OVER (PARTITION BY p.pull_id) AS pages
FROM latest p
JOIN latest one ON one.pull_id = p.pull_id AND one.page_no = 1
WHERE p.page_no BETWEEN 1 AND one.total_pages
