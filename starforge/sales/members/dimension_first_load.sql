SELECT *, row_number() OVER (ORDER BY customer_id) AS id_dim_clientes FROM oltp_customers
