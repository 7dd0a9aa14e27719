-- The database's products and those of the raw files.
-- uses: product_records
SELECT * FROM oltp_products UNION ALL BY NAME SELECT * FROM product_records WHERE prefix = 'raw/products'
