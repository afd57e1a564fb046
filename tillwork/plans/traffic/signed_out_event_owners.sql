WITH signed_out AS (
    SELECT DISTINCT event_id, device_id, event_ts FROM shop_events WHERE account_id IS NULL
),
signed_in AS (
    SELECT device_id, event_ts AS seen_ts, arg_max(account_id, event_id) AS account_id
    FROM shop_events
    WHERE account_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT event_id,
       signed_out.device_id,
       CASE WHEN seen_ts >= event_ts - INTERVAL 30 DAY THEN account_id END AS likely_account_id,
       CASE WHEN seen_ts >= event_ts - INTERVAL 30 DAY THEN seen_ts END AS last_signed_in_ts
FROM signed_out
ASOF LEFT JOIN signed_in ON signed_out.device_id = signed_in.device_id AND event_ts >= seen_ts
