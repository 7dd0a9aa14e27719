-- uses: latest_deliveries
WITH updates AS (
    SELECT d.supplier_id, d.contact_name, d.contact_title, d.city, d.region, d.postal_code, d.country,
           d.phone, d.fax
    FROM oltp_suppliers s JOIN latest_deliveries d USING (supplier_id)
    WHERE d.dim_name = 'dim_fornecedores'
      AND (s.contact_name <> d.contact_name OR s.contact_title <> d.contact_title OR s.city <> d.city
           OR s.region <> d.region OR s.postal_code <> d.postal_code OR s.country <> d.country
           OR s.phone <> d.phone OR s.fax <> d.fax)
)
SELECT *, row_number() OVER (ORDER BY supplier_id) AS id_dim_fornecedores
FROM (FROM oltp_suppliers ANTI JOIN updates USING (supplier_id) UNION ALL FROM updates)
