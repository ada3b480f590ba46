SELECT event_date, store_id, product_id, price,
       median(price) OVER (PARTITION BY product_id) AS median_price,
       price / median_price AS price_ratio
FROM {passed_inventory}
QUALIFY price_ratio > 5 OR price_ratio < 0.2
