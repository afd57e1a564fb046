WITH RECURSIVE ancestry AS (
    SELECT category_id AS member, category_id, parent_id FROM categories
    UNION
    SELECT member, above.category_id, above.parent_id
    FROM ancestry
    JOIN categories AS above ON above.category_id = ancestry.parent_id
),
rooted AS (
    SELECT member AS category_id,
           max(category_id) FILTER (parent_id IS NULL) AS root_id,
           (count(*) - 1)::INT AS depth
    FROM ancestry
    GROUP BY member
    HAVING root_id IS NOT NULL
),
sold AS (
    SELECT category_id AS member, line_id, amount_cents
    FROM order_lines
    JOIN products USING (product_id)
)
SELECT category_id,
       root_id,
       depth,
       count(DISTINCT member) AS subtree_size,
       count(line_id) AS line_count,
       coalesce(sum(amount_cents), 0)::BIGINT AS net_cents
FROM ancestry
LEFT JOIN rooted USING (category_id)
LEFT JOIN sold USING (member)
GROUP BY ALL
