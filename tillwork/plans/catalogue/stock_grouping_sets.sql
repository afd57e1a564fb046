SELECT snapshot_date,
       CASE WHEN grouping(depot) = 0 THEN 'depot_grade'
            WHEN grouping(category_id) = 0 THEN 'category'
            ELSE 'all' END AS group_level,
       depot,
       grade,
       category_id,
       count(*) AS pallet_count,
       coalesce(sum(units), 0)::BIGINT AS total_units,
       coalesce(sum(units::BIGINT * parcel.weight_g), 0)::BIGINT AS total_weight_g
FROM stock_snapshots
LEFT JOIN products USING (product_id)
GROUP BY snapshot_date, GROUPING SETS ((depot, grade), (category_id), ())
