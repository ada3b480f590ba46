SELECT event_date + days::INT AS stock_date, store_id, product_id, event_date AS reported_date,
       available_stock, price, days::INT AS days_carried
FROM (SELECT *, unnest(range(8)) AS days FROM {passed_inventory} WHERE available_stock IS NOT NULL)
WHERE stock_date <= DATE '2024-06-30'
QUALIFY days = min(days) OVER (PARTITION BY stock_date, store_id, product_id)
