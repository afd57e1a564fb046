WITH latest AS (SELECT max(snapshot_date) AS counted_on FROM stock_snapshots),
stock AS (
    SELECT product_id, sum(units) AS units
    FROM stock_snapshots, latest
    WHERE snapshot_date = counted_on AND units > 0 AND grade IS DISTINCT FROM 'damaged'
    GROUP BY product_id
),
demand AS (
    SELECT product_id, sum(quantity) AS units
    FROM order_lines, latest
    WHERE product_id IS NOT NULL
        AND quantity > 0
        AND placed_ts::DATE BETWEEN counted_on - 27 AND counted_on
    GROUP BY product_id
)
SELECT product_id,
       coalesce(stock.units, 0)::BIGINT AS stock_units,
       coalesce(demand.units, 0)::BIGINT AS demand_units,
       stock_units * 28 / nullif(demand_units, 0) AS cover_days,
       CASE WHEN stock_units = 0 THEN 'sold_out'
            WHEN demand_units = 0 THEN 'idle'
            WHEN cover_days < 14 THEN 'low'
            ELSE 'enough' END AS outlook
FROM stock
FULL JOIN demand USING (product_id)
