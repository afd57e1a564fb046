SELECT date_trunc('hour', event_ts) AS window_start,
       date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       event_type,
       count(DISTINCT event_id) AS event_count
FROM shop_events
WHERE received_ts BETWEEN event_ts AND event_ts + INTERVAL 2 HOUR
GROUP BY ALL
