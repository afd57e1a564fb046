WITH states AS (
    SELECT *, (min(changed_ts) OVER (PARTITION BY order_id))::DATE AS order_day
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
),
buyers AS (
    SELECT account_id,
           max(order_day) AS last_order_day,
           count(*) AS order_count,
           coalesce(sum(total_cents), 0)::BIGINT AS spend_cents,
           count(*) OVER () AS buyer_count
    FROM states
    WHERE op <> 'D' AND status IS DISTINCT FROM 'cancelled' AND account_id IS NOT NULL
    GROUP BY account_id
),
scored AS (
    SELECT * EXCLUDE (buyer_count),
           (1 + 5 * (rank() OVER (ORDER BY last_order_day) - 1) // buyer_count)::INT
               AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // buyer_count)::INT
               AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // buyer_count)::INT AS spend_score
    FROM buyers
)
SELECT *,
       if(
           frequency_score + spend_score >= 7,
           if(recency_score >= 3, 'loyal', 'at_risk'),
           if(recency_score >= 3, 'promising', 'lapsed')
       ) AS value_segment
FROM scored
