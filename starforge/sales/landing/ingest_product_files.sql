-- uses: product_records
SELECT * EXCLUDE (prefix, modified_at, record_no) FROM product_records WHERE prefix = 'drop/products/'
