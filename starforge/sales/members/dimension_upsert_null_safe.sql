-- uses: dimension_first_load, latest_deliveries
WITH batch AS (SELECT * FROM latest_deliveries WHERE dim_name = 'dim_clientes')
SELECT id_dim_clientes, customer_id, company_name, contact_name, address, phone, fax, 'unchanged' AS action
FROM dimension_first_load ANTI JOIN batch USING (customer_id)
UNION ALL
SELECT id_dim_clientes, customer_id, b.company_name, b.contact_name, s.address, b.phone, b.fax,
       CASE WHEN b.tracked IS DISTINCT FROM [s.company_name, s.contact_name, s.phone, s.fax]
            THEN 'updated' ELSE 'unchanged' END
FROM dimension_first_load s JOIN batch b USING (customer_id)
UNION ALL
SELECT (SELECT count(*) FROM oltp_customers) + row_number() OVER (ORDER BY customer_id NULLS LAST),
       customer_id, company_name, contact_name, address, phone, fax, 'inserted'
FROM batch ANTI JOIN oltp_customers USING (customer_id)
