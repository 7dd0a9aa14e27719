WITH versions AS (
    SELECT * FROM silver_dim_rows WHERE dim_name = 'dim_produtos' AND product_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY product_id, run_at)
), latest AS (
    SELECT * FROM versions QUALIFY run_at = max(run_at) OVER (PARTITION BY product_id)
)
SELECT f.run_at, f.order_id, f.order_date, f.product_id, f.quantity, v.run_at AS version_at,
       v.product_name AS name_then, v.discontinued AS discontinued_then,
       l.product_name AS name_now, l.discontinued AS discontinued_now
FROM silver_fact_rows f
ASOF LEFT JOIN versions v ON v.product_id = f.product_id AND f.run_at >= v.run_at
LEFT JOIN latest l ON l.product_id = f.product_id
