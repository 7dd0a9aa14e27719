SELECT o_orderkey, o_orderdate::DATE AS order_date, l_quantity, l_extendedprice, l_discount,
       dense_rank() OVER (ORDER BY o_custkey NULLS LAST) AS customer_sk,
       dense_rank() OVER (ORDER BY l_partkey NULLS LAST) AS part_sk,
       dense_rank() OVER (ORDER BY l_suppkey NULLS LAST) AS supplier_sk,
       c_name, c_mktsegment, p_name, p_brand, s_name
FROM orders
LEFT JOIN lineitem ON l_orderkey = o_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN part ON p_partkey = l_partkey
LEFT JOIN supplier ON s_suppkey = l_suppkey
