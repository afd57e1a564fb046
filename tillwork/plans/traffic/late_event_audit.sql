WITH lags AS (
    SELECT channel,
           epoch_us(max(event_ts) OVER earlier_arrivals) - epoch_us(event_ts) AS lag_us
    FROM (SELECT DISTINCT * FROM shop_events WHERE event_ts <= received_ts)
    WINDOW earlier_arrivals AS (
        ORDER BY epoch_us(received_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT channel,
       allowance_minutes,
       count(*) AS event_count,
       count(*) FILTER (lag_us > allowance_minutes::BIGINT * 60000000) AS late_count
FROM lags, unnest([1, 10, 60, 120, 1440]) AS allowances(allowance_minutes)
GROUP BY ALL
