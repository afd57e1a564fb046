WITH baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM order_lines
    WHERE product_id IS NOT NULL AND quantity > 0
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM baskets)
SELECT a.product_id,
       (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT
           AS place,
       b.product_id AS partner_id,
       count(*) AS shared_orders,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.baskets * b.baskets) AS lift
FROM counted AS a
JOIN counted AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2
QUALIFY place <= 5
