-- uses: usable_pages
SELECT response_id, record_no, pull_id, page_no, total_pages,
       record ->> 'customer_id' AS customer_id, record ->> 'company_name' AS company_name,
       record ->> 'contact_name' AS contact_name, record ->> 'address' AS address,
       record ->> 'phone' AS phone, record ->> 'fax' AS fax
FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1)::INT AS record_no
      FROM usable_pages)
