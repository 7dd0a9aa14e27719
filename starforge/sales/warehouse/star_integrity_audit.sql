-- uses: gold_dimensions_load, gold_fact_load
WITH uses AS (
    SELECT dim_name, surrogate_key, count(*) AS fact_rows
    FROM (SELECT unnest(['dim_clientes', 'dim_produtos', 'dim_fornecedores', 'dim_funcionarios',
                         'dim_entregadores', 'dim_categorias']) AS dim_name,
                 unnest([id_dim_clientes, id_dim_produto, id_dim_fornecedores, id_dim_funcionarios,
                         id_dim_entregadores, id_dim_categorias]) AS surrogate_key
          FROM gold_fact_load)
    GROUP BY ALL
), members AS (
    SELECT dim_name, surrogate_key,
           row_number() OVER (PARTITION BY dim_name, natural_key) AS natural_copy,
           row_number() OVER (PARTITION BY dim_name, surrogate_key) AS surrogate_copy
    FROM gold_dimensions_load
)
SELECT dim_name, count(natural_copy) AS members,
       coalesce(max(surrogate_key) FILTER (natural_copy IS NOT NULL), 0) AS highest_key,
       count(natural_copy) FILTER (fact_rows IS NULL) AS unused_members,
       count(*) FILTER (natural_copy = 2) AS repeated_natural_keys,
       count(*) FILTER (surrogate_copy = 2) AS repeated_surrogates,
       coalesce(sum(fact_rows) FILTER (natural_copy IS NULL), 0)::BIGINT AS orphan_rows,
       repeated_natural_keys + repeated_surrogates + orphan_rows = 0 AS sound
FROM (VALUES ('dim_clientes'), ('dim_produtos'), ('dim_fornecedores'), ('dim_funcionarios'),
             ('dim_entregadores'), ('dim_categorias')) AS dimensions(dim_name)
LEFT JOIN (SELECT * FROM members FULL JOIN uses USING (dim_name, surrogate_key)) USING (dim_name)
GROUP BY dim_name
