-- The revenue of an average day, counted once for every day on which the product ran out.
SELECT store_id, product_id, category,
       count_if(stockout_flag) AS stockout_days,
       avg(units_sold) AS avg_units_sold_per_day,
       avg(price) AS avg_price,
       stockout_days * avg_units_sold_per_day * avg_price AS estimated_revenue_at_risk
FROM {inventory}
GROUP BY store_id, product_id, category
