-- The database's members come before those of every run, and its rows count as the oldest load.
-- uses: silver_build, silver_dimensions, keyed_deliveries
WITH arrivals AS (
    SELECT dim_name, natural_key, min(run_at) AS known_at
    FROM (SELECT dim_name, natural_key, TIMESTAMP '-infinity' AS run_at FROM silver_dimensions
          UNION ALL SELECT dim_name, natural_key, run_at FROM keyed_deliveries)
    GROUP BY ALL
), members AS (
    SELECT *, row_number() OVER (
                  PARTITION BY dim_name
                  ORDER BY known_at,
                           CASE WHEN dim_name <> 'dim_clientes' THEN natural_key::BIGINT END NULLS LAST,
                           natural_key NULLS LAST) AS surrogate_key
    FROM arrivals
), fact AS (
    SELECT *, TIMESTAMP '-infinity' AS run_at, TIMESTAMP '2025-01-01' AS dtcarga FROM silver_build
    UNION ALL BY NAME SELECT *, run_at AS dtcarga FROM silver_fact_rows
)
SELECT f.shipped_date, f.freight, f.unit_price, f.quantity, f.discount, f.units_in_stock,
       f.units_on_order, f.order_id, f.order_date, c.surrogate_key AS id_dim_clientes,
       p.surrogate_key AS id_dim_produto, s.surrogate_key AS id_dim_fornecedores,
       e.surrogate_key AS id_dim_funcionarios, h.surrogate_key AS id_dim_entregadores,
       g.surrogate_key AS id_dim_categorias, f.dtcarga
FROM fact f
JOIN members c ON c.dim_name = 'dim_clientes' AND c.natural_key IS NOT DISTINCT FROM f.customer_id
JOIN members p ON p.dim_name = 'dim_produtos' AND p.natural_key IS NOT DISTINCT FROM f.product_id::VARCHAR
JOIN members s ON s.dim_name = 'dim_fornecedores' AND s.natural_key IS NOT DISTINCT FROM f.supplier_id::VARCHAR
JOIN members e ON e.dim_name = 'dim_funcionarios' AND e.natural_key IS NOT DISTINCT FROM f.employee_id::VARCHAR
JOIN members h ON h.dim_name = 'dim_entregadores' AND h.natural_key IS NOT DISTINCT FROM f.shipper_id::VARCHAR
JOIN members g ON g.dim_name = 'dim_categorias' AND g.natural_key IS NOT DISTINCT FROM f.category_id::VARCHAR
WHERE f.run_at >= greatest(c.known_at, p.known_at, s.known_at, e.known_at, h.known_at, g.known_at)
QUALIFY f.run_at = max(f.run_at) OVER (PARTITION BY f.order_date)
