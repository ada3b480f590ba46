-- How often and by how much each supplier is late. A few suppliers send most shipments, so these
-- are summed up before the join. A shipment counts once for every entry of its supplier.
WITH delays AS (
    SELECT supplier_id, count(*) AS sent, count_if(delay_days > 0) AS late,
           avg(delay_days) AS avg_delay_days
    FROM {shipments}
    GROUP BY supplier_id
), names AS (
    SELECT supplier_id, supplier_name, count(*) AS entries
    FROM {suppliers}
    GROUP BY supplier_id, supplier_name
)
SELECT supplier_id, supplier_name,
       sent * coalesce(entries, 1) AS total_shipments,
       late * coalesce(entries, 1) AS delayed_shipments,
       avg_delay_days,
       late / sent AS delay_rate
FROM delays
LEFT JOIN names USING (supplier_id)
