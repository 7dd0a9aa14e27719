-- uses: keyed_deliveries
WITH states AS (
    SELECT * FROM keyed_deliveries WHERE dim_name = 'dim_clientes' AND customer_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id, run_at)
), starts AS (
    SELECT * FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY run_at)
)
SELECT customer_id, (row_number() OVER in_time)::INT AS version_no, company_name, contact_name, phone, fax,
       run_at AS valid_from, lead(run_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW in_time AS (PARTITION BY customer_id ORDER BY run_at)
