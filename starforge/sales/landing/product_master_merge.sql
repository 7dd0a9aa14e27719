-- uses: product_records
SELECT * EXCLUDE (prefix, modified_at, record_no, file_path), coalesce(file_path, 'database') AS source,
       count(*) OVER (PARTITION BY product_id) AS candidates
FROM (SELECT * FROM oltp_products
      UNION ALL BY NAME
      SELECT * FROM product_records WHERE prefix = 'drop/products/' AND product_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY modified_at DESC NULLS LAST, file_path DESC, record_no DESC) = 1
