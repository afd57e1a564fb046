WITH product_tags AS (
    SELECT DISTINCT product_id, lower(trim(unnest(tags), ' ')) AS tag FROM products
),
weekly AS (
    SELECT date_trunc('week', event_ts)::DATE AS week_start,
           tag,
           count(DISTINCT event_id) AS view_count
    FROM shop_events
    JOIN product_tags USING (product_id)
    WHERE event_type = 'view' AND event_ts IS NOT NULL AND tag <> ''
    GROUP BY ALL
),
gains AS (
    SELECT now.*, now.view_count - coalesce(earlier.view_count, 0) AS gain
    FROM weekly AS now
    LEFT JOIN weekly AS earlier ON earlier.tag = now.tag AND earlier.week_start = now.week_start - 7
)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, tag))::INT AS place,
       tag, view_count, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 10
