-- Each member's newest recorded row over all runs.
-- uses: keyed_deliveries
SELECT * FROM keyed_deliveries
QUALIFY row_number() OVER (PARTITION BY dim_name, natural_key ORDER BY run_at DESC, row_id DESC) = 1
