-- uses: stacked_products, stacked_customer_ids
SELECT *, referring_rows * (copies - 1) AS extra_rows
FROM (SELECT 'products' AS table_name, product_id::VARCHAR AS natural_key, count(*) AS copies,
             (SELECT count(*) FROM oltp_order_details d WHERE d.product_id = p.product_id) AS referring_rows
      FROM stacked_products p GROUP BY product_id
      UNION ALL
      SELECT 'customers', customer_id, count(*),
             (SELECT count(*) FROM oltp_orders o WHERE o.customer_id = c.customer_id)
      FROM stacked_customer_ids c GROUP BY customer_id)
WHERE natural_key IS NOT NULL AND copies > 1
