SELECT table_name,
       count(*) FILTER (failure_reason = '') AS passed_rows,
       count(*) FILTER (failure_reason <> '') AS failed_rows
FROM (VALUES ('inventory_daily'), ('purchase_orders'), ('shipments')) AS facts (table_name)
LEFT JOIN {judged_facts} USING (table_name)
GROUP BY ALL
