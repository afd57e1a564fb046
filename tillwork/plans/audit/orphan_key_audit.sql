WITH checked(table_name, column_name, id, is_orphan) AS (
    SELECT 'shop_events', 'account_id', account_id,
           account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts) FROM shop_events
    UNION ALL
    SELECT 'shop_events', 'product_id', product_id,
           product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) FROM shop_events
    UNION ALL
    SELECT 'order_changes', 'account_id', account_id,
           account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts) FROM order_changes
    UNION ALL
    SELECT 'order_lines', 'order_id', order_id,
           order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_changes) FROM order_lines
    UNION ALL
    SELECT 'order_lines', 'product_id', product_id,
           product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) FROM order_lines
    UNION ALL
    SELECT 'price_changes', 'product_id', product_id,
           product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) FROM price_changes
    UNION ALL
    SELECT 'promotions', 'product_id', product_id,
           product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) FROM promotions
    UNION ALL
    SELECT 'stock_snapshots', 'product_id', product_id,
           product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) FROM stock_snapshots
    UNION ALL
    SELECT 'products', 'category_id', category_id,
           category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories) FROM products
    UNION ALL
    SELECT 'categories', 'parent_id', parent_id,
           parent_id IS NOT NULL AND parent_id NOT IN (SELECT category_id FROM categories) FROM categories
    UNION ALL
    SELECT 'erasure_requests', 'account_id', account_id,
           account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts) FROM erasure_requests
    UNION ALL
    SELECT 'nation', 'n_regionkey', n_regionkey,
           n_regionkey IS NOT NULL AND n_regionkey NOT IN (SELECT r_regionkey FROM region) FROM nation
    UNION ALL
    SELECT 'customer', 'c_nationkey', c_nationkey,
           c_nationkey IS NOT NULL AND c_nationkey NOT IN (SELECT n_nationkey FROM nation) FROM customer
    UNION ALL
    SELECT 'supplier', 's_nationkey', s_nationkey,
           s_nationkey IS NOT NULL AND s_nationkey NOT IN (SELECT n_nationkey FROM nation) FROM supplier
    UNION ALL
    SELECT 'orders', 'o_custkey', o_custkey,
           o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM customer) FROM orders
    UNION ALL
    SELECT 'lineitem', 'l_orderkey', l_orderkey,
           l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT o_orderkey FROM orders) FROM lineitem
    UNION ALL
    SELECT 'lineitem', 'l_partkey', l_partkey,
           l_partkey IS NOT NULL AND l_partkey NOT IN (SELECT p_partkey FROM part) FROM lineitem
    UNION ALL
    SELECT 'lineitem', 'l_suppkey', l_suppkey,
           l_suppkey IS NOT NULL AND l_suppkey NOT IN (SELECT s_suppkey FROM supplier) FROM lineitem
)
SELECT table_name,
       column_name,
       count(*) AS row_count,
       count(*) - count(id) AS null_rows,
       count(*) FILTER (is_orphan) AS orphan_rows,
       count(DISTINCT id) FILTER (is_orphan) AS orphan_ids,
       min(id) FILTER (is_orphan) AS first_orphan_id
FROM checked
GROUP BY ALL
