-- Each member starts as stored or as first delivered, and then walks through its key's later runs.
-- uses: inherited_members, keyed_deliveries
WITH RECURSIVE sent AS (
    SELECT *, row_number() OVER (PARTITION BY dim_name, natural_key ORDER BY run_at) AS step
    FROM (FROM keyed_deliveries QUALIFY row_id = max(row_id) OVER (PARTITION BY dim_name, natural_key, run_at))
), starts AS (FROM (
    SELECT *, 0 AS step, TIMESTAMP '-infinity' AS run_at FROM inherited_members
    UNION ALL BY NAME
    SELECT s.*, s.first_name || ' ' || s.last_name AS full_name,
           (SELECT coalesce(max(surrogate_key), 0) FROM inherited_members m WHERE m.dim_name = s.dim_name)
           + row_number() OVER (
               PARTITION BY s.dim_name
               ORDER BY s.run_at, CASE WHEN s.dim_name <> 'dim_clientes' THEN s.natural_key::BIGINT END NULLS LAST,
                        s.natural_key NULLS LAST) AS surrogate_key
    FROM sent s
    ANTI JOIN inherited_members i ON i.dim_name = s.dim_name AND i.natural_key IS NOT DISTINCT FROM s.natural_key
    WHERE s.step = 1
)), walk AS (
    SELECT dim_name, natural_key, surrogate_key, step, tracked FROM starts
    UNION ALL
    SELECT w.dim_name, w.natural_key, w.surrogate_key, s.step,
           CASE WHEN list_bool_or([pair[1] <> pair[2] FOR pair IN list_zip(w.tracked, s.tracked)])
                THEN s.tracked ELSE w.tracked END
    FROM walk w JOIN sent s ON s.dim_name = w.dim_name AND s.natural_key = w.natural_key AND s.step = w.step + 1
), members AS (
    SELECT starts.* REPLACE (
        held[1] AS company_name, held[1] AS product_name, held[1] AS company_name_shipper, held[1] AS category_name,
        try_cast(held[2] AS BIGINT) AS discontinued, held[2] AS phone_shipper, held[2] AS contact_title,
        held[if(is_supplier, 1, 2)] AS contact_name, held[if(is_supplier, 7, 3)] AS phone,
        held[if(is_supplier, 8, 4)] AS fax, held[if(is_supplier, 3, 1)] AS city,
        held[if(is_supplier, 4, 2)] AS region, held[if(is_supplier, 5, 3)] AS postal_code,
        held[if(is_supplier, 6, 4)] AS country)
    FROM starts
    JOIN (SELECT dim_name, surrogate_key, dim_name = 'dim_fornecedores' AS is_supplier, arg_max(tracked, step) AS held
          FROM walk GROUP BY ALL) USING (dim_name, surrogate_key)
), keys AS (
    SELECT dim_name, natural_key, min(surrogate_key) AS id, min(run_at) AS known_at FROM starts GROUP BY ALL
), fact AS (FROM (
    SELECT f.*, f.run_at AS dtcarga, c.id AS id_dim_clientes, p.id AS id_dim_produto, s.id AS id_dim_fornecedores,
           e.id AS id_dim_funcionarios, h.id AS id_dim_entregadores, g.id AS id_dim_categorias
    FROM silver_fact_rows f
    JOIN keys c ON c.dim_name = 'dim_clientes' AND c.natural_key IS NOT DISTINCT FROM f.customer_id
    JOIN keys p ON p.dim_name = 'dim_produtos' AND p.natural_key IS NOT DISTINCT FROM f.product_id::VARCHAR
    JOIN keys s ON s.dim_name = 'dim_fornecedores' AND s.natural_key IS NOT DISTINCT FROM f.supplier_id::VARCHAR
    JOIN keys e ON e.dim_name = 'dim_funcionarios' AND e.natural_key IS NOT DISTINCT FROM f.employee_id::VARCHAR
    JOIN keys h ON h.dim_name = 'dim_entregadores' AND h.natural_key IS NOT DISTINCT FROM f.shipper_id::VARCHAR
    JOIN keys g ON g.dim_name = 'dim_categorias' AND g.natural_key IS NOT DISTINCT FROM f.category_id::VARCHAR
    WHERE f.run_at >= greatest(c.known_at, p.known_at, s.known_at, e.known_at, h.known_at, g.known_at)
    UNION ALL BY NAME SELECT *, TIMESTAMP '-infinity' AS run_at FROM gold_fact_rows
))
SELECT f.shipped_date, f.freight, f.unit_price, f.quantity, f.discount, f.units_in_stock, f.units_on_order,
       f.order_id, f.order_date, f.id_dim_clientes, f.id_dim_produto, f.id_dim_fornecedores,
       f.id_dim_funcionarios, f.id_dim_entregadores, f.id_dim_categorias, f.dtcarga,
       c.customer_id, c.company_name, c.contact_name AS dim_clientes_contact_name, c.address,
       c.phone AS dim_clientes_phone, c.fax AS dim_clientes_fax,
       p.product_id, p.product_name, p.discontinued,
       s.supplier_id, s.contact_name AS dim_fornecedores_contact_name, s.contact_title,
       s.city AS dim_fornecedores_city, s.region AS dim_fornecedores_region,
       s.postal_code AS dim_fornecedores_postal_code, s.country AS dim_fornecedores_country,
       s.phone AS dim_fornecedores_phone, s.fax AS dim_fornecedores_fax,
       e.employee_id, e.first_name, e.last_name, e.full_name, e.city AS dim_funcionarios_city,
       e.region AS dim_funcionarios_region, e.postal_code AS dim_funcionarios_postal_code,
       e.country AS dim_funcionarios_country,
       h.shipper_id, h.company_name_shipper, h.phone_shipper, g.category_id, g.category_name
FROM (FROM fact QUALIFY run_at = max(run_at) OVER (PARTITION BY order_date)) f
LEFT JOIN members c ON c.dim_name = 'dim_clientes' AND c.surrogate_key = f.id_dim_clientes
LEFT JOIN members p ON p.dim_name = 'dim_produtos' AND p.surrogate_key = f.id_dim_produto
LEFT JOIN members s ON s.dim_name = 'dim_fornecedores' AND s.surrogate_key = f.id_dim_fornecedores
LEFT JOIN members e ON e.dim_name = 'dim_funcionarios' AND e.surrogate_key = f.id_dim_funcionarios
LEFT JOIN members h ON h.dim_name = 'dim_entregadores' AND h.surrogate_key = f.id_dim_entregadores
LEFT JOIN members g ON g.dim_name = 'dim_categorias' AND g.surrogate_key = f.id_dim_categorias
