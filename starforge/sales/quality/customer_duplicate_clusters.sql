WITH RECURSIVE numbers AS (
    SELECT * FROM (SELECT customer_id, regexp_replace(unnest([phone, fax]), '[^0-9]', '', 'g') AS digits
                   FROM oltp_customers)
    WHERE length(digits) >= 7 AND digits <> repeat(digits[1], length(digits))
), reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM oltp_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN numbers a ON a.customer_id = r.other JOIN numbers b ON b.digits = a.digits
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1
