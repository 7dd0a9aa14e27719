-- uses: order_totals
SELECT order_id, customer_id, employee_id, order_date, freight, line_count, product_count, quantity, revenue,
       revenue + coalesce(freight, 0) AS order_total, (shipped_date - order_date)::INT AS days_to_ship
FROM order_totals
