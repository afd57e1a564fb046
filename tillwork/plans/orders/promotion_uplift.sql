WITH span AS (
    SELECT min(placed_ts)::DATE AS opening, max(placed_ts)::DATE + 1 AS closing FROM order_lines
),
phases AS (
    SELECT promo_id,
           product_id,
           is_during,
           greatest(if(is_during, start_ts, start_ts - INTERVAL 28 DAY), opening) AS since,
           least(if(is_during, end_ts, start_ts), closing) AS until
    FROM promotions, span, unnest([true, false]) AS kinds(is_during)
),
rates AS (
    SELECT promo_id,
           is_during,
           CASE WHEN since < until THEN
               coalesce(sum(quantity), 0)::DOUBLE / ((epoch_us(until) - epoch_us(since)) / 86400e6)
           END AS rate
    FROM phases
    LEFT JOIN order_lines AS line
        ON line.product_id = phases.product_id
        AND quantity > 0
        AND placed_ts >= since
        AND placed_ts < until
    GROUP BY promo_id, is_during, since, until
)
SELECT promo_id,
       max(rate) FILTER (is_during) AS units_per_day,
       max(rate) FILTER (NOT is_during) AS baseline_units_per_day,
       units_per_day / nullif(baseline_units_per_day, 0) - 1 AS uplift
FROM rates
GROUP BY promo_id
