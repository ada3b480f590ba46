SELECT category, count(*) AS total_records, count(*) FILTER (stockout_flag) AS stockout_records,
       avg((stockout_flag IS TRUE)::INT) AS stockout_rate
FROM {passed_inventory}
GROUP BY ALL
