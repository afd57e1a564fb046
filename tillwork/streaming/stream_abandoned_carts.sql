WITH taken AS (
    SELECT DISTINCT *
    FROM shop_events
    WHERE received_ts BETWEEN event_ts AND event_ts + INTERVAL 2 HOUR
        AND device_id IS NOT NULL
        AND product_id IS NOT NULL
)
SELECT event_id AS cart_id, event_ts AS cart_ts, device_id, product_id, value_cents
FROM taken AS cart
WHERE event_type = 'cart' AND NOT EXISTS (
    FROM taken AS purchase
    WHERE purchase.event_type = 'purchase'
        AND purchase.device_id = cart.device_id
        AND purchase.product_id = cart.product_id
        AND purchase.event_ts >= cart.event_ts
        AND purchase.event_ts < cart.event_ts + INTERVAL 1 HOUR
)
