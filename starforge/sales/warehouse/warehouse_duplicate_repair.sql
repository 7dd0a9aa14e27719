-- The n-th copies of rows that become equal are one row.
-- uses: inherited_members
WITH members AS (
    SELECT dim_name, surrogate_key, min(surrogate_key) OVER (PARTITION BY dim_name, natural_key) AS survivor
    FROM inherited_members
), copies AS (SELECT *, row_number() OVER (PARTITION BY stored) AS copy_no FROM gold_fact_rows stored)
SELECT * EXCLUDE (copy_no) FROM (
SELECT DISTINCT shipped_date, freight, unit_price, quantity, discount, units_in_stock, units_on_order,
       order_id, order_date, coalesce(c.survivor, f.id_dim_clientes) AS id_dim_clientes,
       coalesce(p.survivor, f.id_dim_produto) AS id_dim_produto,
       coalesce(s.survivor, f.id_dim_fornecedores) AS id_dim_fornecedores,
       coalesce(e.survivor, f.id_dim_funcionarios) AS id_dim_funcionarios,
       coalesce(h.survivor, f.id_dim_entregadores) AS id_dim_entregadores,
       coalesce(g.survivor, f.id_dim_categorias) AS id_dim_categorias, dtcarga, copy_no
FROM copies f
LEFT JOIN members c ON c.dim_name = 'dim_clientes' AND c.surrogate_key = f.id_dim_clientes
LEFT JOIN members p ON p.dim_name = 'dim_produtos' AND p.surrogate_key = f.id_dim_produto
LEFT JOIN members s ON s.dim_name = 'dim_fornecedores' AND s.surrogate_key = f.id_dim_fornecedores
LEFT JOIN members e ON e.dim_name = 'dim_funcionarios' AND e.surrogate_key = f.id_dim_funcionarios
LEFT JOIN members h ON h.dim_name = 'dim_entregadores' AND h.surrogate_key = f.id_dim_entregadores
LEFT JOIN members g ON g.dim_name = 'dim_categorias' AND g.surrogate_key = f.id_dim_categorias)
