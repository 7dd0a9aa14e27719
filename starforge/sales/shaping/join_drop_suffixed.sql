SELECT d.*, p.* EXCLUDE (product_id, unit_price)
FROM oltp_order_details d LEFT JOIN oltp_products p ON p.product_id = d.product_id
