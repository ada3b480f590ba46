WITH filled AS (
    UNPIVOT (SELECT count(nullif(COLUMNS(* EXCLUDE (landed_at)), '')) FROM inventory_daily)
    ON COLUMNS(*) INTO NAME column_name VALUE filled_rows
), typed AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (landed_at, feed))::VARCHAR FROM {typed_inventory})
    ON COLUMNS(*) INTO NAME column_name VALUE value
), numbers AS (
    SELECT *, CASE WHEN column_name IN ('inventory_on_hand', 'units_sold', 'units_ordered',
        'demand_forecast', 'price', 'discount', 'available_stock') THEN value::DOUBLE END AS number
    FROM typed
)
SELECT column_name,
       (SELECT count(*) FROM inventory_daily) AS row_count,
       (SELECT count(*) FROM inventory_daily) - filled_rows AS null_rows,
       filled_rows - count(value) AS unreadable_rows,
       count(DISTINCT value) AS distinct_values,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM filled LEFT JOIN numbers USING (column_name)
GROUP BY column_name, filled_rows
