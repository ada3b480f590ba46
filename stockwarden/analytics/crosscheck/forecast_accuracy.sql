SELECT category, date_trunc('month', event_date)::DATE AS month_start, promotion_flag,
       count(*) AS row_count,
       avg(abs(demand_forecast - units_sold)) AS mean_absolute_error,
       sum(abs(demand_forecast - units_sold)) / nullif(sum(units_sold), 0) AS weighted_error,
       sum(demand_forecast) / nullif(sum(units_sold), 0) AS forecast_ratio
FROM {passed_inventory}
WHERE units_sold IS NOT NULL AND demand_forecast IS NOT NULL AND NOT stockout_flag
GROUP BY ALL
