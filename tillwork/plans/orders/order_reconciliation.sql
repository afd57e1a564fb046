WITH states AS (
    SELECT order_id, op, CASE WHEN op <> 'D' THEN total_cents END AS billed_cents
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
)
SELECT order_id,
       billed_cents,
       count(line_id) AS line_count,
       coalesce(sum(amount_cents), 0)::BIGINT AS line_cents,
       CASE WHEN op IS NULL THEN 'no_order'
            WHEN op = 'D' THEN 'deleted'
            WHEN line_count = 0 THEN 'no_lines'
            WHEN billed_cents IS NULL OR count(amount_cents) < line_count THEN 'incomplete'
            WHEN billed_cents = line_cents THEN 'matched'
            ELSE 'mismatched' END AS verdict
FROM states
FULL JOIN order_lines USING (order_id)
GROUP BY order_id, op, billed_cents
