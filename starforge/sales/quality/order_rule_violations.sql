WITH broken(order_id, rule_name) AS (
    SELECT order_id, 'no_order_date' FROM oltp_orders WHERE order_date IS NULL
    UNION ALL SELECT order_id, 'shipped_before_order' FROM oltp_orders WHERE shipped_date < order_date
    UNION ALL SELECT order_id, 'negative_freight' FROM oltp_orders WHERE freight < 0
    UNION ALL SELECT order_id, 'no_lines' FROM oltp_orders ANTI JOIN oltp_order_details USING (order_id)
    UNION ALL SELECT order_id, 'no_order' FROM oltp_order_details ANTI JOIN oltp_orders USING (order_id)
    UNION ALL SELECT order_id, 'bad_price' FROM oltp_order_details WHERE (unit_price >= 0) IS NOT TRUE
    UNION ALL SELECT order_id, 'bad_quantity' FROM oltp_order_details WHERE (quantity > 0) IS NOT TRUE
    UNION ALL SELECT order_id, 'bad_discount' FROM oltp_order_details WHERE discount NOT BETWEEN 0 AND 1
    UNION ALL SELECT order_id, 'repeated_line'
              FROM (FROM oltp_order_details EXCEPT ALL SELECT DISTINCT * FROM oltp_order_details)
)
SELECT order_id, rule_name, count(*) AS bad_rows FROM broken GROUP BY ALL
