SELECT account_id, count(*) AS value_count, median(value_cents)::DOUBLE AS median_cents
FROM (SELECT DISTINCT * FROM shop_events)
WHERE account_id IS NOT NULL AND value_cents IS NOT NULL
GROUP BY account_id
