WITH states AS (
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
)
SELECT placed_ts::DATE AS sales_day,
       sales_region,
       category_id,
       count(*) AS line_count,
       count(DISTINCT order_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount_cents), 0)::BIGINT AS net_cents
FROM order_lines
JOIN states USING (order_id)
LEFT JOIN accounts USING (account_id)
LEFT JOIN products USING (product_id)
WHERE op <> 'D' AND status IS DISTINCT FROM 'cancelled'
GROUP BY ALL
