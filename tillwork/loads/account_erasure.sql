WITH forgotten AS (
    SELECT account_id FROM erasure_requests WHERE account_id IS NOT NULL
),
their_orders AS (
    SELECT order_id FROM order_changes WHERE account_id IN (FROM forgotten)
),
stored(table_name, row_id, folder_day, account_id, order_id, erased) AS (
    SELECT 'shop_events', event_id, received_ts::DATE, account_id, NULL,
           coalesce(account_id IN (FROM forgotten), false)
    FROM shop_events
    UNION
    SELECT 'order_changes', change_id, received_ts::DATE, account_id, order_id, order_id IN (FROM their_orders)
    FROM order_changes
    UNION
    SELECT 'order_lines', line_id, placed_ts::DATE, NULL, order_id, order_id IN (FROM their_orders)
    FROM order_lines
)
SELECT table_name, row_id, folder_day, account_id, order_id,
       bool_or(erased) OVER (PARTITION BY table_name, folder_day) AS rewritten
FROM stored
QUALIFY NOT erased
