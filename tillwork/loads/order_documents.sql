WITH states AS (
    FROM order_changes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
),
nested AS (
    SELECT order_id,
           list(struct_pack(line_id, product_id, quantity, amount_cents, title, tags) ORDER BY line_id) AS lines
    FROM order_lines LEFT JOIN products USING (product_id)
    GROUP BY order_id
)
SELECT order_id, status, total_cents,
       CASE WHEN account_id IS NOT NULL THEN struct_pack(account_id, country, segment) END AS buyer,
       coalesce(lines, []) AS lines
FROM states LEFT JOIN accounts USING (account_id) LEFT JOIN nested USING (order_id)
WHERE op <> 'D'
