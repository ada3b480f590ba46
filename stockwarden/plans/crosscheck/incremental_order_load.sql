SELECT table_name, if(failure_reason = '', 'curated', 'quarantine') AS zone,
       year(day)::INT AS year, month(day)::INT AS month, failure_reason,
       count(*) AS row_count, sum(quantity) AS quantity
FROM {judged_facts}
WHERE table_name <> 'inventory_daily'
GROUP BY ALL
