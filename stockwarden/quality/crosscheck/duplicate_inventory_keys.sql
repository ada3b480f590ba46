SELECT event_date, store_id, product_id, count(*) AS copies,
       count(DISTINCT (category, region, inventory_on_hand, units_sold, units_ordered,
                       demand_forecast, price, discount, promotion_flag, available_stock,
                       stockout_flag)) AS versions,
       (max(landed_at::DATE) - min(landed_at::DATE))::INT AS days_apart
FROM {typed_inventory}
GROUP BY ALL
HAVING copies > 1
