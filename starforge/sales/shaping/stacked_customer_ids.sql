-- The database's customer ids and those of the raw files.
-- uses: checked_records
SELECT customer_id FROM oltp_customers
UNION ALL SELECT cell['customer_id'] FROM checked_records WHERE prefix = 'raw/customers' AND reason IS NULL
