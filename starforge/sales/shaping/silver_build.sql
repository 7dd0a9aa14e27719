-- uses: wide_order_lines
SELECT order_id, order_date, shipped_date, freight, unit_price_x AS unit_price, quantity, discount,
       units_in_stock, units_on_order, customer_id, product_id, supplier_id, employee_id, shipper_id,
       category_id
FROM wide_order_lines
