-- uses: sold_lines
SELECT grouping(year, category_name, ship_country)::INT AS rolled_up, year, category_name, ship_country,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS quantity, sum(revenue) AS revenue
FROM (SELECT *, year(order_date)::INT AS year FROM sold_lines LEFT JOIN oltp_categories USING (category_id))
GROUP BY CUBE (year, category_name, ship_country) HAVING count(*) > 0
