WITH stock AS (
    SELECT product_id, depot, sum(units) AS units,
           sum(sum(units)) OVER (PARTITION BY product_id ORDER BY depot NULLS LAST) AS held_to
    FROM stock_snapshots
    WHERE grade = 'new' AND units > 0 AND snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshots)
    GROUP BY product_id, depot
),
states AS (
    FROM order_changes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
),
queue AS (
    SELECT line_id, product_id, quantity,
           sum(quantity) OVER (PARTITION BY product_id ORDER BY placed_ts, line_id) AS wanted_to
    FROM order_lines JOIN states USING (order_id)
    WHERE shipped_ts IS NULL AND product_id IS NOT NULL AND quantity > 0
      AND op <> 'D' AND status IS DISTINCT FROM 'cancelled'
),
picks AS (
    SELECT line_id, false AS is_backorder, depot, product_id,
           CAST(least(wanted_to, held_to) - greatest(wanted_to - quantity, held_to - units) AS BIGINT) AS unit_count
    FROM queue JOIN stock USING (product_id)
    WHERE unit_count > 0
)
FROM picks
UNION ALL
SELECT line_id, true, NULL, queue.product_id, CAST(quantity - coalesce(sum(unit_count), 0) AS BIGINT) AS lacking
FROM queue LEFT JOIN picks USING (line_id)
GROUP BY line_id, queue.product_id, quantity
HAVING lacking > 0
