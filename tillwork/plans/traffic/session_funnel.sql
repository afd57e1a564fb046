WITH marked AS (
    SELECT device_id,
           event_ts,
           event_type,
           if(event_ts <= lag(event_ts) OVER in_order + INTERVAL 30 MINUTE, NULL, event_ts) AS opens
    FROM shop_events
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_ts)
),
assigned AS (
    SELECT *, max(opens) OVER (PARTITION BY device_id ORDER BY event_ts) AS session_start
    FROM marked
),
with_view AS (
    SELECT *,
           min(event_ts) FILTER (event_type = 'view')
               OVER (PARTITION BY device_id, session_start) AS view_ts
    FROM assigned
),
with_cart AS (
    SELECT *,
           min(event_ts) FILTER (event_type = 'cart' AND event_ts >= view_ts)
               OVER (PARTITION BY device_id, session_start) AS cart_ts
    FROM with_view
),
sessions AS (
    SELECT device_id, session_start, view_ts, cart_ts,
           min(event_ts) FILTER (event_type = 'purchase' AND event_ts >= cart_ts) AS purchase_ts
    FROM with_cart
    GROUP BY ALL
)
SELECT session_start::DATE AS session_day,
       count(*) AS session_count,
       count(view_ts) AS viewed,
       count(cart_ts) AS carted,
       count(purchase_ts) AS purchased
FROM sessions
GROUP BY ALL
