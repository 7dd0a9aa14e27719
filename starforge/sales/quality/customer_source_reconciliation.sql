-- uses: stream_api_customers
WITH compared AS (
    SELECT customer_id,
           CASE WHEN s.customer_id IS NULL THEN 'database_only'
                WHEN d.customer_id IS NULL THEN 'service_only' END AS one_sided,
           nullif(concat_ws(',',
               CASE WHEN d.address IS DISTINCT FROM s.address THEN 'address' END,
               CASE WHEN d.company_name IS DISTINCT FROM s.company_name THEN 'company_name' END,
               CASE WHEN d.contact_name IS DISTINCT FROM s.contact_name THEN 'contact_name' END,
               CASE WHEN d.fax IS DISTINCT FROM s.fax THEN 'fax' END,
               CASE WHEN d.phone IS DISTINCT FROM s.phone THEN 'phone' END), '') AS differing
    FROM oltp_customers d FULL JOIN stream_api_customers s USING (customer_id)
)
SELECT customer_id, coalesce(one_sided, CASE WHEN differing IS NULL THEN 'same' ELSE 'different' END) AS status,
       CASE WHEN one_sided IS NULL THEN differing END AS differing_columns
FROM compared
