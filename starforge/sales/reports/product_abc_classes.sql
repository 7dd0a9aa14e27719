-- uses: sold_lines
WITH earners AS (
    SELECT product_id, sum(exact_revenue) AS exact FROM sold_lines
    WHERE product_id IS NOT NULL GROUP BY 1 HAVING exact > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(exact) OVER best_first AS upto,
           sum(exact) OVER () AS total
    FROM earners WINDOW best_first AS (ORDER BY exact DESC, product_id)
)
SELECT product_id, exact::DOUBLE AS revenue, place, upto::DOUBLE / total::DOUBLE AS running_share,
       CASE WHEN upto - exact < total * 0.8 THEN 'A' WHEN upto - exact < total * 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
