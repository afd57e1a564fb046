WITH activity AS (
    SELECT DISTINCT account_id, date_trunc('week', event_ts)::DATE AS week
    FROM shop_events
    WHERE account_id IS NOT NULL AND event_ts IS NOT NULL
),
members AS (SELECT account_id, min(week) AS cohort_week FROM activity GROUP BY account_id),
cohorts AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY cohort_week)
SELECT cohort_week,
       ((week - cohort_week) // 7)::INT AS week_offset,
       count(*) AS active_accounts,
       cohort_size,
       count(*) / cohort_size AS retention
FROM activity
JOIN members USING (account_id)
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
