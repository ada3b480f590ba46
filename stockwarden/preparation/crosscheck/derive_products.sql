SELECT product_id, 'Product ' || product_id AS product_name,
       coalesce(last(category ORDER BY event_date, file_id, line_no)
                    FILTER (category IS NOT NULL), 'Unknown') AS category,
       coalesce(round_even(median(price) * 100, 0) / 100, 0) AS unit_price,
       coalesce(avg(units_sold), 0) AS avg_units_sold,
       greatest(10, ceil(avg_units_sold * 7))::BIGINT AS reorder_level,
       greatest(reorder_level + 5, ceil(avg_units_sold * 14))::BIGINT AS reorder_quantity
FROM {normalize_inventory}
GROUP BY product_id
