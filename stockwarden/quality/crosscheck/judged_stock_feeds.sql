SELECT event_date, store_id, product_id, category, region, inventory_on_hand, units_sold,
       units_ordered, demand_forecast, price, discount, promotion_flag, available_stock,
       stockout_flag,
       concat_ws('; ',
           if(event_date IS NULL, 'event_date_not_null', NULL),
           if(trim(product_id, ' ') <> '', NULL, 'product_id_not_null'),
           if(trim(store_id, ' ') <> '', NULL, 'store_id_not_null'),
           if(inventory_on_hand < 0, 'inventory_on_hand_non_negative', NULL),
           if(units_sold < 0, 'units_sold_non_negative', NULL),
           if(price <= 0, 'price_positive', NULL),
           if(count(*) OVER (PARTITION BY feed, event_date, store_id, product_id) > 1,
              'duplicate_logical_key', NULL),
           if(available_stock <> inventory_on_hand - units_sold,
              'available_stock_matches_formula', NULL),
           if(stockout_flag <> (inventory_on_hand - units_sold <= 0),
              'stockout_flag_matches_formula', NULL),
           if(product_id IN (SELECT product_id FROM products),
              NULL, 'product_id_exists_in_products'),
           if(store_id IN (SELECT store_id FROM stores), NULL, 'store_id_exists_in_stores')
       ) AS failure_reason,
       landed_at, feed
FROM {typed_stock_feeds}
