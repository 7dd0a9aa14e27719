-- uses: counted_pages, api_page_records
SELECT pull_id, page_no, record_no, nullif(customer_id, '') AS customer_id,
       nullif(company_name, '') AS company_name, nullif(contact_name, '') AS contact_name,
       nullif(address, '') AS address, nullif(phone, '') AS phone, nullif(fax, '') AS fax
FROM api_page_records
WHERE response_id IN (SELECT response_id FROM counted_pages WHERE pages = total_pages)
  AND NOT regexp_matches(concat(customer_id, company_name, contact_name, address, phone, fax), '[^\x00-\xFF]')
