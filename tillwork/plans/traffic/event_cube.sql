SELECT grouping(channel, event_type, segment)::INT AS group_level,
       channel,
       event_type,
       segment,
       count(*) AS event_count,
       count(DISTINCT account_id) AS account_count,
       coalesce(sum(value_cents), 0)::BIGINT AS total_cents
FROM (SELECT DISTINCT * FROM shop_events)
LEFT JOIN accounts USING (account_id)
GROUP BY CUBE (channel, event_type, segment)
HAVING count(*) > 0
