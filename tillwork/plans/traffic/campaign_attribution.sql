WITH purchases AS (SELECT DISTINCT * FROM shop_events WHERE event_type = 'purchase'),
named AS (
    SELECT event_id, account_id, event_ts, lower(trim(member ->> '$', ' ')) AS campaign
    FROM (SELECT *, try_cast(props AS JSON) -> '$.campaign' AS member FROM shop_events)
    WHERE json_type(member) = 'VARCHAR'
),
touches AS (
    SELECT account_id, event_ts, arg_max(campaign, event_id) AS campaign
    FROM named
    WHERE campaign <> '' AND event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT if(touches.event_ts >= purchases.event_ts - INTERVAL 7 DAY, campaign, NULL) AS campaign,
       count(*) AS purchase_count,
       coalesce(sum(value_cents), 0)::BIGINT AS revenue_cents
FROM purchases
ASOF LEFT JOIN touches
    ON purchases.account_id = touches.account_id AND purchases.event_ts >= touches.event_ts
GROUP BY 1
