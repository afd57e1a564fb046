WITH RECURSIVE uses AS (
    SELECT DISTINCT account_id, device_id FROM shop_events WHERE account_id IS NOT NULL
),
reach AS (
    SELECT account_id, account_id AS other FROM uses
    UNION
    SELECT reach.account_id, theirs.account_id
    FROM reach
    JOIN uses AS ours ON ours.account_id = reach.other
    JOIN uses AS theirs ON theirs.device_id = ours.device_id
)
SELECT account_id, min(other) AS group_id, count(*) AS group_size
FROM reach
GROUP BY account_id
