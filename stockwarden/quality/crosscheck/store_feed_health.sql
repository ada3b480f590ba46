SELECT store_id,
       count(failure_reason) AS input_rows,
       count(*) FILTER (failure_reason <> '') AS quarantined_rows,
       avg((failure_reason = '')::INT) AS row_pass_rate,
       count(*) FILTER (landed_at::DATE > event_date + 2) AS late_rows,
       count(*) FILTER (event_date > landed_at::DATE) AS future_rows,
       max(event_date) FILTER (failure_reason = '' AND event_date <= DATE '2024-07-01')
           AS latest_event_date,
       if(latest_event_date >= DATE '2024-06-29', 'Fresh', 'Stale') AS freshness_status
FROM (SELECT DISTINCT store_id FROM stores WHERE store_id <> '')
LEFT JOIN {judged_inventory} USING (store_id)
GROUP BY store_id
