-- The share of each category's reports that show a stockout, by the category the store reported.
SELECT category,
       count(*) AS total_records,
       count_if(stockout_flag) AS stockout_records,
       stockout_records / total_records AS stockout_rate
FROM {inventory}
GROUP BY category
