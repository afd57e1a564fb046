WITH marked AS (
    SELECT account_id,
           event_ts,
           if(event_ts <= lag(event_ts) OVER in_order + INTERVAL 30 MINUTE, NULL, event_ts) AS opens
    FROM (SELECT DISTINCT * FROM shop_events)
    WHERE account_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY account_id ORDER BY event_ts)
),
assigned AS (
    SELECT *, max(opens) OVER (PARTITION BY account_id ORDER BY event_ts) AS session_start
    FROM marked
)
SELECT account_id,
       session_start,
       max(event_ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS event_count
FROM assigned
GROUP BY account_id, session_start
