SELECT 'inventory_daily' AS table_name, count(*) AS row_count,
       count(DISTINCT (event_date, store_id, product_id)) AS distinct_keys,
       min(event_date) AS earliest_date, max(event_date) AS latest_date
FROM {typed_inventory}
UNION ALL
SELECT table_name, row_count, distinct_keys, min(day), max(day)
FROM {unique_key_check} LEFT JOIN {judged_facts} USING (table_name)
GROUP BY ALL
