WITH earlier AS (SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1996),
later AS (SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1997)
SELECT o_custkey, 'kept' AS diff_kind FROM (FROM earlier INTERSECT FROM later)
UNION ALL
SELECT o_custkey, 'removed' FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT o_custkey, 'added' FROM (FROM later EXCEPT FROM earlier)
