WITH prices AS (
    FROM price_changes
    QUALIFY price_id = max(price_id) OVER (PARTITION BY product_id, valid_ts)
)
SELECT line_id,
       price_id,
       price_cents AS list_cents,
       quantity * price_cents - amount_cents AS markdown_cents
FROM order_lines AS line
ASOF LEFT JOIN prices ON line.product_id = prices.product_id AND placed_ts >= valid_ts
