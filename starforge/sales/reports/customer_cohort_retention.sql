WITH visits AS (
    SELECT customer_id, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM oltp_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), grid AS (
    SELECT cohort_month,
           unnest(generate_series(0, date_diff('month', cohort_month,
                                               (SELECT max(order_date) FROM oltp_orders))))::INT
               AS months_since,
           count(DISTINCT customer_id) AS cohort_size
    FROM visits GROUP BY cohort_month
), counted AS (
    SELECT g.*, count(DISTINCT v.customer_id) AS active_customers
    FROM grid g
    LEFT JOIN visits v
        ON v.cohort_month = g.cohort_month AND date_diff('month', v.cohort_month, v.order_date) = g.months_since
    GROUP BY ALL
)
SELECT *, active_customers / cohort_size AS retention FROM counted
