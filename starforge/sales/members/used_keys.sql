-- Each recorded fact row once per dimension, with that key and the run that first delivered it.
-- uses: keyed_deliveries
WITH uses AS (
    SELECT *,
           unnest(['dim_clientes', 'dim_produtos', 'dim_fornecedores', 'dim_funcionarios',
                   'dim_entregadores', 'dim_categorias']) AS dim_name,
           unnest([customer_id, product_id::VARCHAR, supplier_id::VARCHAR, employee_id::VARCHAR,
                   shipper_id::VARCHAR, category_id::VARCHAR]) AS natural_key
    FROM (SELECT row_number() OVER () AS row_no, * FROM silver_fact_rows)
)
SELECT u.*, d.known_at
FROM uses u
LEFT JOIN (SELECT dim_name, natural_key, min(run_at) AS known_at FROM keyed_deliveries GROUP BY ALL) d
    ON d.dim_name = u.dim_name AND d.natural_key IS NOT DISTINCT FROM u.natural_key
