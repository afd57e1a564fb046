SELECT promo_id,
       count(line_id) AS line_count,
       count(DISTINCT order_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount_cents), 0)::BIGINT AS net_cents
FROM promotions AS promo
LEFT JOIN order_lines AS line
    ON line.product_id = promo.product_id
    AND placed_ts >= start_ts
    AND placed_ts < coalesce(end_ts, TIMESTAMP 'infinity')
GROUP BY promo_id
