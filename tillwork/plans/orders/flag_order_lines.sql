WITH checked AS (
    SELECT line_id, [
        if(amount_cents >= 0, NULL, 'amount_not_negative'),
        if(discount_pct BETWEEN 0 AND 100, NULL, 'discount_in_range'),
        if(product_id IN (SELECT product_id FROM products), NULL, 'product_known'),
        if(quantity > 0, NULL, 'quantity_positive'),
        if(shipped_ts >= placed_ts, NULL, 'shipped_after_placed')
    ] AS failures
    FROM order_lines
)
SELECT line_id,
       coalesce(array_to_string(failures, ','), '') AS failed_rules,
       list_count(failures)::INT AS failed_count
FROM checked
