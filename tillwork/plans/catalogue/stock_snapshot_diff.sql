WITH steps AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM stock_snapshots)
    QUALIFY next_date IS NOT NULL
),
earlier AS (
    SELECT next_date AS snapshot_date, depot, product_id, grade, units
    FROM stock_snapshots
    JOIN steps USING (snapshot_date)
),
later AS (
    SELECT snapshot_date, depot, product_id, grade, units
    FROM stock_snapshots
    WHERE snapshot_date IN (SELECT next_date FROM steps)
)
SELECT *, count(*) AS copies
FROM (
    SELECT *, 'kept' AS diff_kind FROM (FROM earlier INTERSECT ALL FROM later)
    UNION ALL
    SELECT *, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL
    SELECT *, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
)
GROUP BY ALL
