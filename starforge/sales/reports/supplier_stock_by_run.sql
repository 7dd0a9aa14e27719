WITH products AS (
    SELECT run_at, supplier_id, product_id, coalesce(max(units_in_stock), 0) AS in_stock,
           coalesce(max(units_on_order), 0) AS on_order
    FROM silver_fact_rows WHERE product_id IS NOT NULL GROUP BY ALL
), suppliers AS (
    SELECT run_at, supplier_id, count(*) AS product_count, sum(in_stock)::BIGINT AS units_in_stock,
           sum(on_order)::BIGINT AS units_on_order
    FROM products GROUP BY ALL
)
SELECT *, units_in_stock - lag(units_in_stock) OVER (PARTITION BY supplier_id ORDER BY run_at) AS stock_change
FROM suppliers
