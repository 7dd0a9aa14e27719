-- uses: sold_lines
WITH sales AS (
    SELECT year(order_date)::INT AS year, p.category_id, product_id, product_name,
           sum(quantity)::BIGINT AS quantity, sum(exact_revenue) AS exact
    FROM sold_lines JOIN oltp_products p USING (product_id) WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT year, category_id,
       (row_number() OVER (PARTITION BY year, category_id ORDER BY exact DESC, product_id))::INT AS place,
       product_id, product_name, quantity, exact::DOUBLE AS revenue
FROM sales QUALIFY place <= 5
