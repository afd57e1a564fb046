WITH sales AS (
    SELECT product_id, count(*) AS line_count, coalesce(sum(amount_cents), 0)::BIGINT AS net_cents
    FROM order_lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT (row_number() OVER (ORDER BY net_cents DESC, product_id))::INT AS place,
       product_id, title, line_count, net_cents
FROM sales
LEFT JOIN products USING (product_id)
QUALIFY place <= 20
