-- uses: gold_build
SELECT shipped_date, freight, unit_price, quantity, discount, units_in_stock, units_on_order, order_id,
       order_date, id_dim_clientes, id_dim_produto, id_dim_fornecedores, id_dim_funcionarios,
       id_dim_entregadores, id_dim_categorias, dtcarga
FROM gold_build
