-- uses: basket_items
WITH RECURSIVE limits AS (
    SELECT count(DISTINCT order_id) AS total, greatest(5, ceil(total / 500)) AS needed FROM basket_items
), found(order_id, ids, baskets) AS (
    SELECT order_id, [product_id], count(*) OVER (PARTITION BY product_id) FROM basket_items
    UNION ALL
    SELECT f.order_id, list_append(f.ids, i.product_id), count(*) OVER (PARTITION BY f.ids, i.product_id)
    FROM found f JOIN basket_items i ON i.order_id = f.order_id AND i.product_id > f.ids[-1]
    WHERE f.baskets >= (SELECT needed FROM limits)
)
SELECT DISTINCT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, baskets,
       baskets / (SELECT total FROM limits) AS support
FROM found WHERE len(ids) > 1 AND baskets >= (SELECT needed FROM limits)
