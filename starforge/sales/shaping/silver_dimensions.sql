-- uses: silver_build
WITH members AS (
    SELECT 'dim_clientes' AS dim_name, customer_id AS natural_key, *
    FROM (SELECT DISTINCT customer_id FROM silver_build) LEFT JOIN oltp_customers USING (customer_id)
    UNION ALL BY NAME
    SELECT 'dim_produtos' AS dim_name, product_id::VARCHAR AS natural_key, *
    FROM (SELECT DISTINCT product_id FROM silver_build) LEFT JOIN oltp_products USING (product_id)
    UNION ALL BY NAME
    SELECT 'dim_fornecedores' AS dim_name, supplier_id::VARCHAR AS natural_key, *
    FROM (SELECT DISTINCT supplier_id FROM silver_build) LEFT JOIN oltp_suppliers USING (supplier_id)
    UNION ALL BY NAME
    SELECT 'dim_funcionarios' AS dim_name, employee_id::VARCHAR AS natural_key, *
    FROM (SELECT DISTINCT employee_id FROM silver_build) LEFT JOIN oltp_employees USING (employee_id)
    UNION ALL BY NAME
    SELECT 'dim_entregadores' AS dim_name, shipper_id::VARCHAR AS natural_key,
           company_name AS company_name_shipper, phone AS phone_shipper
    FROM (SELECT DISTINCT shipper_id FROM silver_build) LEFT JOIN oltp_shippers USING (shipper_id)
    UNION ALL BY NAME
    SELECT 'dim_categorias' AS dim_name, category_id::VARCHAR AS natural_key, *
    FROM (SELECT DISTINCT category_id FROM silver_build) LEFT JOIN oltp_categories USING (category_id)
)
SELECT dim_name, natural_key, company_name, contact_name, contact_title, address, phone, fax, city,
       region, postal_code, country, product_name, discontinued, category_name, company_name_shipper,
       phone_shipper, first_name, last_name, first_name || ' ' || last_name AS full_name
FROM members
