-- uses: sold_lines
WITH recent AS (
    SELECT product_id, sum(quantity)::BIGINT AS sold FROM sold_lines
    WHERE order_date >= (SELECT max(order_date) - 89 FROM oltp_orders) GROUP BY 1
)
SELECT product_id, supplier_id, coalesce(sold, 0) AS sold_90_days,
       coalesce(units_in_stock, 0) + coalesce(units_on_order, 0) AS available,
       CASE WHEN sold > 0 THEN 90 * available / sold END AS days_of_cover,
       (discontinued = 0 AND available <= reorder_level) IS TRUE AS needs_reorder
FROM oltp_products LEFT JOIN recent USING (product_id)
