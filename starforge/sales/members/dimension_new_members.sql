-- uses: latest_deliveries
SELECT (SELECT count(*) FROM oltp_products) + row_number() OVER (ORDER BY product_id NULLS LAST)
           AS id_dim_produto,
       product_id, product_name, discontinued
FROM latest_deliveries ANTI JOIN oltp_products USING (product_id)
WHERE dim_name = 'dim_produtos'
