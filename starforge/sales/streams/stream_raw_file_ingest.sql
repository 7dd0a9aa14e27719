-- uses: checked_records
SELECT file_path, cell['order_id']::BIGINT AS order_id, cell['product_id']::BIGINT AS product_id,
       cell['unit_price']::DOUBLE AS unit_price, cell['quantity']::BIGINT AS quantity,
       cell['discount']::DOUBLE AS discount
FROM checked_records WHERE prefix = 'raw/order_details' AND reason IS NULL
