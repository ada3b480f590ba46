SELECT * EXCLUDE (units_ordered, demand_forecast, price, discount, promotion_flag),
       price, price * inventory_on_hand AS estimated_inventory_value
FROM {passed_inventory}
