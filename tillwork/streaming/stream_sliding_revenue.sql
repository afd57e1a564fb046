WITH purchases AS (
    SELECT DISTINCT *
    FROM shop_events
    WHERE event_type = 'purchase' AND received_ts BETWEEN event_ts AND event_ts + INTERVAL 2 HOUR
),
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) - back * INTERVAL 15 MINUTE AS window_start
    FROM purchases, range(4) AS quarters(back)
)
SELECT window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       sales_region,
       count(*) AS purchase_count,
       coalesce(sum(value_cents), 0)::BIGINT AS revenue_cents
FROM windowed
LEFT JOIN accounts USING (account_id)
GROUP BY window_start, sales_region
