SELECT CASE grouping(r_name, n_name) WHEN 0 THEN 'nation' WHEN 1 THEN 'region' ELSE 'all' END
           AS group_level,
       r_name AS region,
       n_name AS nation,
       count(*) AS order_count,
       count(DISTINCT o_custkey) AS customer_count,
       sum(if(isfinite(o_totalprice), round(o_totalprice * 100)::BIGINT, 0))::BIGINT
           AS sales_cents
FROM orders
LEFT JOIN (
    customer
    JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
) ON o_custkey = c_custkey
GROUP BY ROLLUP (r_name, n_name)
HAVING count(*) > 0
