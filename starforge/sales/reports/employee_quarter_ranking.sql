-- uses: order_totals
WITH sales AS (
    SELECT date_trunc('quarter', order_date)::DATE AS quarter_start, employee_id,
           count(*) AS order_count, sum(exact_revenue) AS exact
    FROM order_totals WHERE order_date IS NOT NULL AND employee_id IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, (rank() OVER (PARTITION BY quarter_start ORDER BY exact DESC))::INT AS place,
           sum(exact) OVER (PARTITION BY quarter_start) AS total
    FROM sales
)
SELECT r.quarter_start, r.employee_id, e.first_name || ' ' || e.last_name AS full_name, r.order_count,
       r.exact::DOUBLE AS revenue, r.place, p.place AS previous_place,
       r.exact::DOUBLE / nullif(r.total, 0)::DOUBLE AS share
FROM ranked r
LEFT JOIN ranked p ON p.employee_id = r.employee_id AND p.quarter_start = r.quarter_start - INTERVAL 3 MONTH
LEFT JOIN oltp_employees e ON e.employee_id = r.employee_id
