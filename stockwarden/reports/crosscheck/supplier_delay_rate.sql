SELECT supplier_id, nullif(supplier_name, '') AS supplier_name, count(*) AS total_shipments,
       count(*) FILTER (delay_days > 0) AS delayed_shipments, avg(delay_days) AS avg_delay_days,
       avg(if(delay_days > 0, 1, 0)) AS delay_rate
FROM {passed_shipments} JOIN suppliers USING (supplier_id)
GROUP BY ALL
