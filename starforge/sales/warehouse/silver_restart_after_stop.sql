-- uses: silver_build, silver_dimensions
WITH sizes AS (
    SELECT target, count(name) AS size
    FROM (SELECT unnest(['fato_pedidos', 'dim_clientes', 'dim_produtos', 'dim_fornecedores',
                         'dim_funcionarios', 'dim_entregadores', 'dim_categorias']) AS target)
    LEFT JOIN (SELECT 'fato_pedidos' AS name FROM silver_build UNION ALL SELECT dim_name FROM silver_dimensions)
        ON name = target
    GROUP BY target
)
SELECT unnest([1, 2, 3]) AS attempt, target, unnest(['failed', 'built', 'skipped']) AS outcome,
       unnest([0, 1, 1])::BIGINT AS committed_runs, unnest([NULL, size, size]) AS stored_rows
FROM sizes
