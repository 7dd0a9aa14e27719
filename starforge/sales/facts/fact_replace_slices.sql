-- uses: silver_build, stream_fact_slices
SELECT *, TIMESTAMP '2025-01-01' AS dtcarga FROM silver_build b
WHERE NOT EXISTS (FROM silver_fact_rows s WHERE s.order_date IS NOT DISTINCT FROM b.order_date)
UNION ALL BY NAME
SELECT * FROM stream_fact_slices
