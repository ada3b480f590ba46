SELECT product_id, category, sum(units_sold) / count(units_sold) AS avg_units_sold_per_day,
       sum(units_sold) AS total_units_sold, count(DISTINCT event_date) AS active_days
FROM {passed_inventory}
GROUP BY ALL
