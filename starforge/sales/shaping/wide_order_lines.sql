SELECT o.*, d.product_id, d.unit_price AS unit_price_x, d.quantity, d.discount,
       h.shipper_id, h.company_name AS company_name_x, h.phone AS phone_x,
       c.company_name AS company_name_y, c.contact_name AS contact_name_x, c.address,
       c.phone AS phone_y, c.fax AS fax_x,
       e.first_name, e.last_name, e.city AS city_x, e.region AS region_x,
       e.postal_code AS postal_code_x, e.country AS country_x, e.reports_to,
       p.product_name, p.supplier_id, p.category_id, p.quantity_per_unit, p.unit_price AS unit_price_y,
       p.units_in_stock, p.units_on_order, p.reorder_level, p.discontinued, g.category_name,
       s.contact_name AS contact_name_y, s.contact_title, s.city AS city_y, s.region AS region_y,
       s.postal_code AS postal_code_y, s.country AS country_y, s.phone, s.fax AS fax_y
FROM oltp_orders o
LEFT JOIN oltp_order_details d ON d.order_id = o.order_id
LEFT JOIN oltp_shippers h ON h.shipper_id = o.ship_via
LEFT JOIN oltp_customers c ON c.customer_id = o.customer_id
LEFT JOIN oltp_employees e ON e.employee_id = o.employee_id
LEFT JOIN oltp_products p ON p.product_id = d.product_id
LEFT JOIN oltp_categories g ON g.category_id = p.category_id
LEFT JOIN oltp_suppliers s ON s.supplier_id = p.supplier_id
