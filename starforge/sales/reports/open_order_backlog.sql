-- uses: order_totals, order_days
SELECT v.ship_via, calendar_date, count(o.order_id) AS open_orders,
       coalesce(sum(o.quantity), 0)::BIGINT AS open_quantity,
       count(*) FILTER (o.required_date < calendar_date) AS overdue_orders
FROM (SELECT DISTINCT ship_via, unnest((SELECT list(calendar_date) FROM order_days)) AS calendar_date
      FROM (SELECT DISTINCT ship_via FROM oltp_orders)) v
LEFT JOIN order_totals o
    ON o.ship_via IS NOT DISTINCT FROM v.ship_via AND o.order_date <= calendar_date
   AND coalesce(o.shipped_date, DATE 'infinity') > calendar_date
GROUP BY ALL
