WITH replaced AS (
    SELECT * FROM {passed_inventory}
    WHERE last_day(event_date) IN (SELECT last_day(event_date) FROM {passed_resend})
)
SELECT event_date, store_id, product_id,
       CASE WHEN a.store_id IS NULL THEN 'added' WHEN b.store_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           if(a.category IS DISTINCT FROM b.category, 'category', NULL),
           if(a.region IS DISTINCT FROM b.region, 'region', NULL),
           if(a.inventory_on_hand IS DISTINCT FROM b.inventory_on_hand, 'inventory_on_hand', NULL),
           if(a.units_sold IS DISTINCT FROM b.units_sold, 'units_sold', NULL),
           if(a.units_ordered IS DISTINCT FROM b.units_ordered, 'units_ordered', NULL),
           if(a.demand_forecast IS DISTINCT FROM b.demand_forecast, 'demand_forecast', NULL),
           if(a.price IS DISTINCT FROM b.price, 'price', NULL),
           if(a.discount IS DISTINCT FROM b.discount, 'discount', NULL),
           if(a.promotion_flag IS DISTINCT FROM b.promotion_flag, 'promotion_flag', NULL),
           if(a.available_stock IS DISTINCT FROM b.available_stock, 'available_stock', NULL),
           if(a.stockout_flag IS DISTINCT FROM b.stockout_flag, 'stockout_flag', NULL)
       ) END AS changed_columns,
       a.inventory_on_hand AS old_inventory_on_hand, b.inventory_on_hand AS new_inventory_on_hand,
       a.units_sold AS old_units_sold, b.units_sold AS new_units_sold
FROM replaced AS a FULL JOIN {passed_resend} AS b USING (event_date, store_id, product_id)
WHERE changed_columns IS DISTINCT FROM ''
