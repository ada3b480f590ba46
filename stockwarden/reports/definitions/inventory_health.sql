-- Stock, sales and the value of the stock for every store, product and day.
SELECT event_date, store_id, product_id, category, region,
       inventory_on_hand, units_sold, available_stock, stockout_flag, price,
       inventory_on_hand * price AS estimated_inventory_value
FROM {inventory}
