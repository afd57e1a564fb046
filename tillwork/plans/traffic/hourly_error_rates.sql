WITH hours AS (
    SELECT date_trunc('hour', event_ts) AS window_start,
           channel,
           count(DISTINCT event_id) AS event_count,
           count(DISTINCT event_id) FILTER (event_type = 'error') AS error_count
    FROM shop_events
    WHERE event_ts IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *,
           (sum(error_count) OVER week_before + 1) / (sum(event_count) OVER week_before + 2)
               AS usual_rate
    FROM hours
    WINDOW week_before AS (
        PARTITION BY channel ORDER BY window_start
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )
)
SELECT *,
       (error_count - event_count * usual_rate) / sqrt(event_count * usual_rate * (1 - usual_rate))
           AS z_score,
       coalesce(z_score >= 3 AND error_count >= 5, false) AS is_spike
FROM compared
