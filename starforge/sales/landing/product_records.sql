-- The good records of all product files.
-- uses: checked_records
SELECT prefix, modified_at, record_no, file_path, cell['product_id']::BIGINT AS product_id,
       cell['product_name'] AS product_name, cell['supplier_id']::BIGINT AS supplier_id,
       cell['category_id']::BIGINT AS category_id, cell['quantity_per_unit'] AS quantity_per_unit,
       cell['unit_price']::DOUBLE AS unit_price, cell['units_in_stock']::BIGINT AS units_in_stock,
       cell['units_on_order']::BIGINT AS units_on_order, cell['reorder_level']::BIGINT AS reorder_level,
       cell['discontinued']::BIGINT AS discontinued
FROM checked_records WHERE prefix IN ('drop/products/', 'raw/products') AND reason IS NULL
    AND NOT (prefix = 'drop/products/' AND regexp_matches(file_path, '[^\x00-\xFF]'))
