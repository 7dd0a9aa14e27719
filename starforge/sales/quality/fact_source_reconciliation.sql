-- uses: stream_fact_slices
WITH delivered AS (
    SELECT order_date, count(*) AS n, sum(quantity)::BIGINT AS quantity, list(DISTINCT order_id) AS ids
    FROM stream_fact_slices GROUP BY 1
), source AS (
    SELECT order_date, count(*) AS n, sum(quantity)::BIGINT AS quantity, list(DISTINCT order_id) AS ids
    FROM oltp_orders LEFT JOIN oltp_order_details USING (order_id) GROUP BY 1
), compared AS (
    SELECT d.order_date, coalesce(s.n, 0) AS source_rows, d.n AS delivered_rows,
           coalesce(s.quantity, 0) AS source_quantity, coalesce(d.quantity, 0) AS delivered_quantity,
           len([id FOR id IN d.ids IF NOT list_contains(coalesce(s.ids, []), id)]) AS added_orders,
           len([id FOR id IN coalesce(s.ids, []) IF NOT list_contains(d.ids, id)]) AS removed_orders
    FROM delivered d LEFT JOIN source s ON s.order_date IS NOT DISTINCT FROM d.order_date
)
SELECT *, (source_rows, source_quantity, 0, 0)
          = (delivered_rows, delivered_quantity, added_orders, removed_orders) AS balanced
FROM compared
