-- Days with under 70% or over 130% of the usual number of reports.
-- The window sees only one row per calendar day.
SELECT event_date, row_count, avg_daily_row_count,
       row_count / avg_daily_row_count AS row_count_ratio,
       if(row_count_ratio BETWEEN 0.7D AND 1.3D, 'Normal', 'Possible Anomaly') AS anomaly_status
FROM (
    SELECT event_date, count(*) AS row_count, avg(count(*)) OVER () AS avg_daily_row_count
    FROM {inventory}
    GROUP BY event_date
)
