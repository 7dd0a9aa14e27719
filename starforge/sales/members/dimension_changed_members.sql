-- uses: latest_deliveries
WITH cells AS (
    SELECT c.customer_id, unnest(['company_name', 'contact_name', 'phone', 'fax']) AS column_name,
           unnest([c.company_name, c.contact_name, c.phone, c.fax]) AS old_value,
           unnest(d.tracked) AS new_value
    FROM oltp_customers c JOIN latest_deliveries d USING (customer_id)
    WHERE d.dim_name = 'dim_clientes'
)
SELECT *, coalesce(bool_or(old_value <> new_value) OVER (PARTITION BY customer_id), false) AS applied
FROM cells WHERE old_value IS DISTINCT FROM new_value
