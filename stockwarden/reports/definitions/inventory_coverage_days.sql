-- For how many days of average sales the peak stock of a product in a store would last.
SELECT store_id, product_id,
       max(inventory_on_hand) AS inventory_on_hand,
       avg(units_sold) AS avg_units_sold_per_day,
       try_divide(max(inventory_on_hand), avg(units_sold)) AS coverage_days
FROM {inventory}
GROUP BY store_id, product_id
