SELECT if(failure_reason = '', 'curated', 'quarantine') AS zone, year(event_date)::INT AS year,
       month(event_date)::INT AS month, failure_reason, count(*) AS row_count
FROM {singly_judged_inventory}
GROUP BY ALL
