SELECT event_date, store_id, count(*) AS total_records,
       count(*) FILTER (stockout_flag) AS stockout_records,
       avg((stockout_flag IS TRUE)::INT) AS stockout_rate
FROM {singly_judged_inventory}
WHERE failure_reason = '' AND landing_lag BETWEEN 0 AND 7
GROUP BY ALL
