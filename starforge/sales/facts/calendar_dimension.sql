-- uses: order_days
SELECT d AS calendar_date, year(d) AS year, month(d) AS month, day(d) AS day,
       dayofweek(d) + 1 AS day_of_week, quarter(d) AS quarter, strftime(d, '%U')::BIGINT AS week,
       dayofyear(d) AS day_of_year, make_date(year(d), month(d), 1) AS first_day_of_month,
       make_date(year(d), quarter(d) * 3 - 2, 1) AS first_day_of_quarter,
       make_date(year(d), 1, 1) AS first_day_of_year, d + (7 - isodow(d))::INT AS week_ending_on
FROM order_days days(d)
