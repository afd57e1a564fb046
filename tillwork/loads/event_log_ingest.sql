WITH judged AS (
    SELECT DISTINCT
           event_id,
           event_ts,
           doc -> '$.campaign' AS member,
           CASE WHEN event_ts IS NULL THEN 'no_time'
                WHEN event_ts > received_ts THEN 'clock_ahead'
                WHEN account_id IS NULL AND device_id IS NULL THEN 'no_actor'
                WHEN coalesce(event_type, '')
                    NOT IN ('view', 'click', 'cart', 'purchase', 'search', 'error') THEN 'bad_type'
                WHEN props IS NOT NULL AND json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_props'
                ELSE 'clean' END AS verdict
    FROM (SELECT *, try_cast(props AS JSON) AS doc FROM shop_events)
)
SELECT event_id,
       verdict,
       CASE WHEN verdict = 'clean' THEN event_ts::DATE END AS event_day,
       CASE WHEN verdict = 'clean' AND json_type(member) = 'VARCHAR' THEN member ->> '$' END
           AS campaign
FROM judged
