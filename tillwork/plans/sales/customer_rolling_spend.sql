WITH priced AS (
    SELECT *, CASE WHEN isfinite(o_totalprice) THEN round(o_totalprice * 100)::BIGINT END AS cents
    FROM orders
    WHERE o_custkey IS NOT NULL
)
SELECT o_orderkey,
       o_custkey,
       cents AS order_cents,
       (sum(coalesce(cents, 0)) OVER (in_order ROWS UNBOUNDED PRECEDING))::BIGINT AS running_cents,
       (sum(coalesce(cents, 0)) OVER (in_order ROWS 2 PRECEDING))::BIGINT AS last3_cents,
       cents - lag(cents) OVER in_order AS change_cents
FROM priced
WINDOW in_order AS (PARTITION BY o_custkey ORDER BY o_orderdate NULLS LAST, o_orderkey)
