WITH steps AS (
    SELECT event_type AS from_type,
           coalesce(lead(event_ts) OVER in_order > event_ts + INTERVAL 30 MINUTE, true) AS is_exit,
           lead(event_type) OVER in_order AS next_type
    FROM (SELECT DISTINCT * FROM shop_events)
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_ts, event_id)
)
SELECT from_type,
       if(is_exit, NULL, next_type) AS to_type,
       is_exit,
       count(*) AS step_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM steps
GROUP BY from_type, to_type, is_exit
