SELECT store_id, product_id, max(inventory_on_hand) AS inventory_on_hand,
       avg(units_sold) AS avg_units_sold_per_day,
       if(sum(units_sold) > 0, max(inventory_on_hand) / avg(units_sold), NULL) AS coverage_days
FROM {passed_inventory}
GROUP BY ALL
