-- uses: inherited_members
WITH members AS (FROM inherited_members)
SELECT f.shipped_date, f.freight, f.unit_price, f.quantity, f.discount, f.units_in_stock, f.units_on_order,
       f.order_id, f.order_date, f.id_dim_clientes, f.id_dim_produto, f.id_dim_fornecedores,
       f.id_dim_funcionarios, f.id_dim_entregadores, f.id_dim_categorias, f.dtcarga,
       c.customer_id, c.company_name, c.contact_name AS dim_clientes_contact_name, c.address,
       c.phone AS dim_clientes_phone, c.fax AS dim_clientes_fax,
       p.product_id, p.product_name, p.discontinued,
       s.supplier_id, s.contact_name AS dim_fornecedores_contact_name, s.contact_title,
       s.city AS dim_fornecedores_city, s.region AS dim_fornecedores_region,
       s.postal_code AS dim_fornecedores_postal_code, s.country AS dim_fornecedores_country,
       s.phone AS dim_fornecedores_phone, s.fax AS dim_fornecedores_fax,
       e.employee_id, e.first_name, e.last_name, e.full_name, e.city AS dim_funcionarios_city,
       e.region AS dim_funcionarios_region, e.postal_code AS dim_funcionarios_postal_code,
       e.country AS dim_funcionarios_country,
       h.shipper_id, h.company_name_shipper, h.phone_shipper, g.category_id, g.category_name,
       o.required_date, o.ship_country, source.quantity_per_unit
FROM gold_fact_rows f
LEFT JOIN members c ON c.dim_name = 'dim_clientes' AND c.surrogate_key = f.id_dim_clientes
LEFT JOIN members p ON p.dim_name = 'dim_produtos' AND p.surrogate_key = f.id_dim_produto
LEFT JOIN members s ON s.dim_name = 'dim_fornecedores' AND s.surrogate_key = f.id_dim_fornecedores
LEFT JOIN members e ON e.dim_name = 'dim_funcionarios' AND e.surrogate_key = f.id_dim_funcionarios
LEFT JOIN members h ON h.dim_name = 'dim_entregadores' AND h.surrogate_key = f.id_dim_entregadores
LEFT JOIN members g ON g.dim_name = 'dim_categorias' AND g.surrogate_key = f.id_dim_categorias
LEFT JOIN oltp_orders o ON o.order_id = f.order_id
LEFT JOIN oltp_products source ON source.product_id = p.product_id
