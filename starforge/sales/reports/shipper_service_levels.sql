WITH months AS (
    SELECT shipper_id, date_trunc('month', order_date)::DATE AS month_start,
           company_name AS company_name_shipper, count(*) AS order_count,
           coalesce(sum(freight), 0) AS freight, count(shipped_date) AS shipped_orders,
           count(*) FILTER (shipped_date > required_date) AS late_orders,
           list_sort(list((shipped_date - order_date)::INT) FILTER (shipped_date - order_date IS NOT NULL))
               AS days
    FROM oltp_orders LEFT JOIN oltp_shippers ON shipper_id = ship_via GROUP BY ALL
)
SELECT * EXCLUDE (days), days[(len(days) + 1) // 2] AS median_days,
       days[(len(days) * 9 + 9) // 10] AS p90_days
FROM months
