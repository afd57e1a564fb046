WITH states AS (
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
)
SELECT status, count(*) AS order_count, coalesce(sum(total_cents), 0)::BIGINT AS total_cents
FROM states
WHERE op <> 'D'
GROUP BY status
