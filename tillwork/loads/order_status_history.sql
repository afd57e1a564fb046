WITH turning_points AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM order_changes)
    WINDOW in_order AS (PARTITION BY order_id ORDER BY change_id)
    QUALIFY op = 'D'
        OR lag(op, 1, 'D') OVER in_order = 'D'
        OR lag(status) OVER in_order IS DISTINCT FROM status
),
periods AS (
    SELECT *, lead(changed_ts) OVER (PARTITION BY order_id ORDER BY change_id) AS valid_to
    FROM turning_points
)
SELECT order_id,
       (row_number() OVER (PARTITION BY order_id ORDER BY change_id))::INT AS version_no,
       change_id,
       status,
       changed_ts AS valid_from,
       valid_to,
       valid_to IS NULL AS is_current
FROM periods
WHERE op <> 'D'
