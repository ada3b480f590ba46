SELECT today.event_date, store_id, product_id,
       sum(past.units_sold) FILTER (past.event_date > today.event_date - 7) AS units_7d,
       avg(past.units_sold) AS avg_units_28d,
       count(past.units_sold) AS reported_days_28d,
       any_value(today.inventory_on_hand) / nullif(avg(past.units_sold), 0) AS coverage_days
FROM {passed_inventory} AS today JOIN {passed_inventory} AS past USING (store_id, product_id)
WHERE today.event_date - past.event_date BETWEEN 0 AND 27
GROUP BY ALL
