-- Walk through each member's runs, noting the row whose tracked values the dimension holds.
-- uses: keyed_deliveries
WITH RECURSIVE sent AS (
    SELECT *, row_number() OVER (PARTITION BY dim_name, natural_key ORDER BY run_at) AS step
    FROM (SELECT * FROM keyed_deliveries
          QUALIFY row_id = max(row_id) OVER (PARTITION BY dim_name, natural_key, run_at))
), walk AS (
    SELECT dim_name, natural_key, step, row_id AS first_row, row_id AS held_row FROM sent WHERE step = 1
    UNION ALL
    SELECT w.dim_name, w.natural_key, s.step, w.first_row,
           CASE WHEN list_bool_or([pair[1] <> pair[2] FOR pair IN list_zip(held.tracked, s.tracked)])
                THEN s.row_id ELSE w.held_row END
    FROM walk w
    JOIN sent held ON held.row_id = w.held_row
    JOIN sent s ON s.dim_name = w.dim_name AND s.natural_key = w.natural_key AND s.step = w.step + 1
)
SELECT f.dim_name,
       row_number() OVER (
           PARTITION BY f.dim_name
           ORDER BY f.run_at, CASE WHEN f.dim_name <> 'dim_clientes' THEN f.natural_key::BIGINT END NULLS LAST,
                    f.natural_key NULLS LAST) AS surrogate_key,
       f.natural_key, h.company_name, h.contact_name, h.contact_title, f.address, h.phone, h.fax, h.city,
       h.region, h.postal_code, h.country, h.product_name, h.discontinued, h.category_name,
       h.company_name_shipper, h.phone_shipper, f.first_name, f.last_name,
       f.first_name || ' ' || f.last_name AS full_name
FROM (SELECT first_row, arg_max(held_row, step) AS held_row FROM walk GROUP BY first_row) w
JOIN sent f ON f.row_id = w.first_row
JOIN sent h ON h.row_id = w.held_row
