WITH sales AS (
    SELECT product_id, sum(amount_cents)::BIGINT AS net_cents
    FROM order_lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING net_cents > 0
),
ranked AS (
    SELECT *,
           row_number() OVER best_first AS place,
           (sum(net_cents) OVER best_first)::BIGINT AS so_far,
           (sum(net_cents) OVER ())::BIGINT AS total
    FROM sales
    WINDOW best_first AS (ORDER BY net_cents DESC, product_id)
)
SELECT product_id,
       place,
       net_cents,
       so_far / total AS cumulative_share,
       CASE WHEN (so_far - net_cents) / total < 0.8 THEN 'A'
            WHEN (so_far - net_cents) / total < 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
