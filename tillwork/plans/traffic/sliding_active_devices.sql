SELECT (event_ts::DATE - back::INT)::TIMESTAMP AS window_start,
       (event_ts::DATE - back::INT + 7)::TIMESTAMP AS window_end,
       channel,
       count(DISTINCT event_id) AS event_count,
       count(DISTINCT device_id) AS device_count
FROM shop_events, range(7) AS days(back)
WHERE event_ts IS NOT NULL
GROUP BY ALL
