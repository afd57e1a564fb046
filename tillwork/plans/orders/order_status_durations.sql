WITH turning_points AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM order_changes)
    WINDOW in_order AS (PARTITION BY order_id ORDER BY change_id)
    QUALIFY op = 'D'
        OR lag(op, 1, 'D') OVER in_order = 'D'
        OR lag(status) OVER in_order IS DISTINCT FROM status
),
stays AS (
    SELECT *, lead(changed_ts) OVER (PARTITION BY order_id ORDER BY change_id) AS left_ts
    FROM turning_points
)
SELECT date_trunc('week', changed_ts)::DATE AS week_start,
       status,
       count(*) AS stay_count,
       median(epoch_us(left_ts) - epoch_us(changed_ts)) / 3600e6 AS median_hours
FROM stays
WHERE op <> 'D' AND left_ts >= changed_ts
GROUP BY ALL
