WITH binned AS (
    SELECT category, date_trunc('month', event_date)::DATE AS month_start,
           CASE WHEN units_sold IS NULL THEN 0 WHEN units_sold = 0 THEN 1
                WHEN units_sold <= 5 THEN 2 WHEN units_sold <= 10 THEN 3
                WHEN units_sold <= 20 THEN 4 WHEN units_sold <= 50 THEN 5 ELSE 6 END AS own_bin,
           unnest(range(7)) AS bin
    FROM {passed_inventory}
), shares AS (
    SELECT category, month_start, bin, count(*) AS row_count,
           (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 3.5) AS share
    FROM binned
    GROUP BY ALL
)
SELECT p.category, p.month_start, p.row_count, q.row_count AS previous_row_count,
       sum((p.share - q.share) * ln(p.share / q.share)) AS drift_index
FROM shares AS p
JOIN shares AS q ON p.category = q.category AND p.bin = q.bin
    AND q.month_start = p.month_start - INTERVAL 1 MONTH
GROUP BY ALL
