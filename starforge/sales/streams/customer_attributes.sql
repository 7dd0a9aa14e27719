-- All columns but the surrogate, which depends on the order of arrival.
SELECT customer_id, company_name, contact_name,
       first_value(address) OVER (PARTITION BY customer_id ORDER BY run_at, row_id DESC) AS address, phone, fax
FROM silver_dim_rows WHERE dim_name = 'dim_clientes'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY run_at DESC, row_id DESC) = 1
