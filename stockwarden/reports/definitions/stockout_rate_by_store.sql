-- The share of each store's reports that show a stockout. A missing flag is no stockout.
SELECT store_id,
       count(*) AS total_records,
       count_if(stockout_flag) AS stockout_records,
       stockout_records / total_records AS stockout_rate
FROM {inventory}
GROUP BY store_id
