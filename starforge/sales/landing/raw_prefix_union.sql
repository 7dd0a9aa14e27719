-- uses: checked_records
SELECT file_path, cell['order_id']::BIGINT AS order_id, cell['customer_id'] AS customer_id,
       cell['employee_id']::BIGINT AS employee_id, cell['ship_via']::BIGINT AS ship_via,
       cell['order_date']::DATE AS order_date, cell['required_date']::DATE AS required_date,
       cell['shipped_date']::DATE AS shipped_date, cell['freight']::DOUBLE AS freight,
       cell['ship_address'] AS ship_address, cell['ship_city'] AS ship_city,
       cell['ship_postal_code'] AS ship_postal_code, cell['ship_country'] AS ship_country
FROM checked_records WHERE prefix = 'raw/orders' AND reason IS NULL
