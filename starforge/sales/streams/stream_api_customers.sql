-- uses: api_page_records
SELECT customer_id, company_name, contact_name, address, phone, fax,
       min(fetched_at) OVER own AS first_seen_at, max(fetched_at) OVER own AS last_seen_at,
       count(*) OVER own AS sightings
FROM api_page_records JOIN api_pages USING (response_id)
WHERE customer_id IS NOT NULL
WINDOW own AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (own ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
