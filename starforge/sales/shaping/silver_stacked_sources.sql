-- uses: raw_prefix_union, stream_raw_file_ingest, stacked_products, stacked_customer_ids
SELECT o.order_id, o.order_date, o.shipped_date, o.freight, d.unit_price, d.quantity, d.discount,
       p.units_in_stock, p.units_on_order, o.customer_id, d.product_id, p.supplier_id, o.employee_id,
       h.shipper_id, p.category_id
FROM (FROM oltp_orders UNION ALL BY NAME FROM raw_prefix_union) o
LEFT JOIN (FROM oltp_order_details UNION ALL BY NAME FROM stream_raw_file_ingest) d
    ON d.order_id = o.order_id
LEFT JOIN oltp_shippers h ON h.shipper_id = o.ship_via
LEFT JOIN stacked_customer_ids c ON c.customer_id = o.customer_id
LEFT JOIN stacked_products p ON p.product_id = d.product_id
