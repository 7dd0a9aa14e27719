-- uses: stream_fact_slices
SELECT order_date, category_id, dtcarga AS run_at, count(*) AS row_count,
       count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(unit_price * quantity * (1 - coalesce(discount, 0))), 0) AS revenue
FROM stream_fact_slices GROUP BY ALL
