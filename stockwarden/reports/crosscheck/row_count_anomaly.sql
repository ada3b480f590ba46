SELECT *, row_count / avg_daily_row_count AS row_count_ratio,
       if(row_count_ratio < 0.7 OR row_count_ratio > 1.3, 'Possible Anomaly', 'Normal')
           AS anomaly_status
FROM (
    SELECT event_date, count(*) AS row_count,
           (SELECT count(*) / count(DISTINCT event_date) FROM {passed_inventory})
               AS avg_daily_row_count
    FROM {passed_inventory}
    GROUP BY event_date
)
