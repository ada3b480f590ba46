SELECT file_id, column_names, missing_columns, count(line_no) AS data_lines,
       CASE WHEN missing_columns IS NOT NULL THEN 'missing_columns'
            WHEN count(event_date) = 0 THEN 'no_dates' ELSE 'ok' END AS status
FROM (
    SELECT file_id, array_to_string(names, ',') AS column_names,
           nullif(array_to_string(list_sort([
               name FOR name IN ['event_date', 'store_id', 'product_id', 'category', 'region',
                   'inventory_on_hand', 'units_sold', 'units_ordered', 'demand_forecast', 'price',
                   'discount', 'promotion_flag']
               IF NOT list_contains(names, name)]), ','), '') AS missing_columns
    FROM {export_headers}
)
LEFT JOIN {export_values} USING (file_id)
GROUP BY file_id, column_names, missing_columns
