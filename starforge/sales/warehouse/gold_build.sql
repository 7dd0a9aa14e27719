-- uses: checked_fact_rows, gold_dimensions_load
WITH fact AS (
    SELECT * FROM checked_fact_rows WHERE missing_dimensions IS NULL
    QUALIFY run_at = max(run_at) OVER (PARTITION BY order_date)
), members AS (FROM gold_dimensions_load)
SELECT f.shipped_date, f.freight, f.unit_price, f.quantity, f.discount, f.units_in_stock,
       f.units_on_order, f.order_id, f.order_date, c.surrogate_key AS id_dim_clientes,
       p.surrogate_key AS id_dim_produto, s.surrogate_key AS id_dim_fornecedores,
       e.surrogate_key AS id_dim_funcionarios, h.surrogate_key AS id_dim_entregadores,
       g.surrogate_key AS id_dim_categorias, f.run_at AS dtcarga,
       f.customer_id, c.company_name, c.contact_name AS dim_clientes_contact_name, c.address,
       c.phone AS dim_clientes_phone, c.fax AS dim_clientes_fax,
       f.product_id, p.product_name, p.discontinued,
       f.supplier_id, s.contact_name AS dim_fornecedores_contact_name, s.contact_title,
       s.city AS dim_fornecedores_city, s.region AS dim_fornecedores_region,
       s.postal_code AS dim_fornecedores_postal_code, s.country AS dim_fornecedores_country,
       s.phone AS dim_fornecedores_phone, s.fax AS dim_fornecedores_fax,
       f.employee_id, e.first_name, e.last_name, e.full_name, e.city AS dim_funcionarios_city,
       e.region AS dim_funcionarios_region, e.postal_code AS dim_funcionarios_postal_code,
       e.country AS dim_funcionarios_country,
       f.shipper_id, h.company_name_shipper, h.phone_shipper, f.category_id, g.category_name
FROM fact f
JOIN members c ON c.dim_name = 'dim_clientes' AND c.natural_key IS NOT DISTINCT FROM f.customer_id
JOIN members p ON p.dim_name = 'dim_produtos' AND p.natural_key IS NOT DISTINCT FROM f.product_id::VARCHAR
JOIN members s ON s.dim_name = 'dim_fornecedores' AND s.natural_key IS NOT DISTINCT FROM f.supplier_id::VARCHAR
JOIN members e ON e.dim_name = 'dim_funcionarios' AND e.natural_key IS NOT DISTINCT FROM f.employee_id::VARCHAR
JOIN members h ON h.dim_name = 'dim_entregadores' AND h.natural_key IS NOT DISTINCT FROM f.shipper_id::VARCHAR
JOIN members g ON g.dim_name = 'dim_categorias' AND g.natural_key IS NOT DISTINCT FROM f.category_id::VARCHAR
