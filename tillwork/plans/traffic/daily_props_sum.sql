WITH numbers AS (
    SELECT ts, CASE WHEN json_type(member) LIKE '%BIGINT' THEN try_cast(member AS INT) END AS k
    FROM (SELECT ts, try_cast(props AS JSON) -> '$.k' AS member FROM events)
)
SELECT ts::DATE AS event_day, count(*) AS row_count, count(k) AS k_count, sum(k)::BIGINT AS k_sum
FROM numbers
GROUP BY ALL
