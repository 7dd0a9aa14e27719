WITH children(relation, id) AS (
    SELECT 'order_details.order_id', order_id::VARCHAR FROM oltp_order_details
    UNION ALL SELECT 'order_details.product_id', product_id FROM oltp_order_details
    UNION ALL SELECT 'orders.customer_id', customer_id FROM oltp_orders
    UNION ALL SELECT 'orders.employee_id', employee_id FROM oltp_orders
    UNION ALL SELECT 'orders.ship_via', ship_via FROM oltp_orders
    UNION ALL SELECT 'products.supplier_id', supplier_id FROM oltp_products
    UNION ALL SELECT 'products.category_id', category_id FROM oltp_products
), parents(relation, id) AS (
    SELECT 'order_details.order_id', order_id::VARCHAR FROM oltp_orders
    UNION ALL SELECT 'order_details.product_id', product_id FROM oltp_products
    UNION ALL SELECT 'orders.customer_id', customer_id FROM oltp_customers
    UNION ALL SELECT 'orders.employee_id', employee_id FROM oltp_employees
    UNION ALL SELECT 'orders.ship_via', shipper_id FROM oltp_shippers
    UNION ALL SELECT 'products.supplier_id', supplier_id FROM oltp_suppliers
    UNION ALL SELECT 'products.category_id', category_id FROM oltp_categories
), orphans AS (FROM children ANTI JOIN parents USING (relation, id)),
unused AS (FROM parents ANTI JOIN children USING (relation, id))
SELECT name AS relation,
       (SELECT count(*) FROM children WHERE relation = name) AS child_rows,
       (SELECT count(*) FROM children WHERE relation = name AND id IS NULL) AS null_rows,
       (SELECT count(id) FROM orphans WHERE relation = name) AS orphan_rows,
       (SELECT count(DISTINCT id) FROM orphans WHERE relation = name) AS orphan_keys,
       (SELECT count(*) FROM unused WHERE relation = name) AS unused_parents
FROM (SELECT unnest(['order_details.order_id', 'order_details.product_id', 'orders.customer_id',
                     'orders.employee_id', 'orders.ship_via', 'products.supplier_id',
                     'products.category_id']) AS name)
