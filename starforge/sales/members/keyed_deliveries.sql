-- The recorded rows of the six dimensions, each with its own dimension's key as text.
SELECT *, CASE dim_name
              WHEN 'dim_clientes' THEN customer_id
              WHEN 'dim_produtos' THEN product_id::VARCHAR
              WHEN 'dim_fornecedores' THEN supplier_id::VARCHAR
              WHEN 'dim_funcionarios' THEN employee_id::VARCHAR
              WHEN 'dim_entregadores' THEN shipper_id::VARCHAR
              WHEN 'dim_categorias' THEN category_id::VARCHAR
          END AS natural_key,
       CASE dim_name
           WHEN 'dim_clientes' THEN [company_name, contact_name, phone, fax]
           WHEN 'dim_produtos' THEN [product_name, discontinued::VARCHAR]
           WHEN 'dim_fornecedores'
               THEN [contact_name, contact_title, city, region, postal_code, country, phone, fax]
           WHEN 'dim_funcionarios' THEN [city, region, postal_code, country]
           WHEN 'dim_entregadores' THEN [company_name_shipper, phone_shipper]
           WHEN 'dim_categorias' THEN [category_name]
       END AS tracked,
       CASE dim_name WHEN 'dim_clientes' THEN [address] WHEN 'dim_funcionarios' THEN [first_name, last_name]
                     ELSE [] END AS untracked
FROM silver_dim_rows WHERE tracked IS NOT NULL
