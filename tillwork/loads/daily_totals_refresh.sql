SELECT event_ts::DATE AS event_day,
       event_type,
       count(*) AS event_count,
       count(DISTINCT account_id) AS account_count,
       coalesce(sum(value_cents), 0)::BIGINT AS total_cents,
       max(max(received_ts)) OVER (PARTITION BY event_day) >= TIMESTAMP '2024-03-25' AS refreshed
FROM (SELECT DISTINCT * FROM shop_events)
WHERE event_ts IS NOT NULL
GROUP BY event_day, event_type
