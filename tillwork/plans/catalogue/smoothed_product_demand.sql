WITH daily AS (
    SELECT product_id, placed_ts::DATE AS day, sum(quantity)::DOUBLE AS units
    FROM order_lines
    WHERE product_id IS NOT NULL AND quantity > 0
    GROUP BY ALL
),
calendar AS (
    SELECT product_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT product_id, min(day) AS first_day FROM daily GROUP BY product_id),
         (SELECT max(placed_ts)::DATE AS last_day FROM order_lines)
)
SELECT product_id,
       min(day) AS first_day,
       count(*)::INT AS day_count,
       list_reduce(list(coalesce(units, 0) ORDER BY day), lambda level, x: 0.3 * x + 0.7 * level)
           AS smoothed_units
FROM calendar
LEFT JOIN daily USING (product_id, day)
GROUP BY product_id
