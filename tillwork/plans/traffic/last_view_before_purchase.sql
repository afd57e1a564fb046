WITH purchases AS (SELECT DISTINCT * FROM shop_events WHERE event_type = 'purchase'),
views AS (
    SELECT DISTINCT *
    FROM shop_events
    WHERE event_type = 'view' AND event_ts IS NOT NULL
    QUALIFY event_id = max(event_id) OVER (PARTITION BY account_id, event_ts)
),
matches AS (
    SELECT purchases.event_id AS purchase_id, views.*
    FROM purchases
    ASOF JOIN views
        ON purchases.account_id = views.account_id AND purchases.event_ts >= views.event_ts
    WHERE purchases.event_ts IS NOT NULL
)
SELECT purchases.event_id AS purchase_id,
       purchases.account_id,
       purchases.event_ts AS purchase_ts,
       matches.event_id AS view_id,
       matches.event_ts AS view_ts,
       matches.product_id AS view_product_id
FROM purchases
LEFT JOIN matches ON matches.purchase_id = purchases.event_id
