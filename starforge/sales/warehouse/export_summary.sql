-- uses: wide_order_lines
SELECT (row_number() OVER (ORDER BY order_id, product_id NULLS LAST, unit_price_x NULLS LAST,
                                    quantity NULLS LAST, discount NULLS LAST))::INT AS preview_no,
       count(*) OVER () AS total_rows, order_id, order_date, company_name_y AS company_name, product_id,
       product_name, unit_price_x AS unit_price, quantity, discount
FROM wide_order_lines QUALIFY preview_no <= 5
