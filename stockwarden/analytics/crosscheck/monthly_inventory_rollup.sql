SELECT CASE grouping(month_start, region, category)
           WHEN 0 THEN 'month_region_category' WHEN 1 THEN 'month_region' WHEN 3 THEN 'month'
           ELSE 'all' END AS grain,
       month_start, region, category, count(*) AS total_records,
       avg((stockout_flag IS TRUE)::INT) AS stockout_rate,
       sum(units_sold) AS units_sold,
       sum(units_sold * price) AS gross_revenue,
       sum(units_sold + 0 * inventory_on_hand) / nullif(sum(inventory_on_hand + 0 * units_sold), 0)
           AS daily_stock_turn
FROM (SELECT *, date_trunc('month', event_date)::DATE AS month_start FROM {passed_inventory})
GROUP BY ROLLUP (month_start, region, category)
HAVING count(*) > 0
