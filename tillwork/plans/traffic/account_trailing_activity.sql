SELECT event_id,
       account_id,
       count(*) OVER span AS events_24h,
       coalesce(sum(value_cents) FILTER (event_type = 'purchase') OVER span, 0)::BIGINT
           AS purchase_cents_24h
FROM (SELECT DISTINCT * FROM shop_events)
WHERE account_id IS NOT NULL AND event_ts IS NOT NULL
WINDOW span AS (
    PARTITION BY account_id ORDER BY epoch_us(event_ts)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
