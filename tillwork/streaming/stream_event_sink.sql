SELECT DISTINCT
       event_id,
       received_ts::DATE AS received_day,
       event_ts, event_type, account_id, product_id, sales_region, category_id
FROM shop_events
LEFT JOIN accounts USING (account_id)
LEFT JOIN products USING (product_id)
