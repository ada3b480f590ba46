-- How fast each product sells per store and day, and on how many days it was reported.
-- The days are gathered in a set, which the calendar bounds, to save a shuffle by product and day.
SELECT product_id, category,
       avg(units_sold) AS avg_units_sold_per_day,
       sum(units_sold) AS total_units_sold,
       bigint(size(collect_set(event_date))) AS active_days
FROM {inventory}
GROUP BY product_id, category
