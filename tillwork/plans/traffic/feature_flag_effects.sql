WITH events AS (
    SELECT DISTINCT event_id, device_id, event_type, value_cents, try_cast(props AS JSON) -> '$.flags' AS flags
    FROM shop_events
    WHERE device_id IS NOT NULL
),
metrics AS (
    UNPIVOT (
        SELECT device_id,
               CAST(count(*) FILTER (event_type = 'purchase') > 0 AS DOUBLE) AS conversion,
               CAST(coalesce(sum(value_cents) FILTER (event_type = 'purchase'), 0) AS DOUBLE) AS revenue_cents
        FROM events
        GROUP BY device_id
    ) ON conversion, revenue_cents INTO NAME metric VALUE amount
),
elements AS (
    SELECT device_id, unnest(json_extract(flags, '$[*]')) AS element FROM events WHERE json_type(flags) = 'ARRAY'
),
flagged AS (
    SELECT DISTINCT device_id, element ->> '$' AS flag, true AS is_on FROM elements WHERE json_type(element) = 'VARCHAR'
)
SELECT flag,
       metric,
       count(is_on) AS on_devices,
       count(*) - count(is_on) AS off_devices,
       avg(amount) FILTER (is_on) AS on_mean,
       avg(amount) FILTER (is_on IS NULL) AS off_mean,
       sqrt(var_samp(amount) FILTER (is_on) / on_devices
            + var_samp(amount) FILTER (is_on IS NULL) / off_devices) AS std_error
FROM (SELECT DISTINCT flag FROM flagged)
CROSS JOIN metrics
LEFT JOIN flagged USING (device_id, flag)
GROUP BY flag, metric
