WITH sent AS (
    SELECT feed, event_date,
           struct_pack(*COLUMNS(* EXCLUDE (failure_reason, landed_at, feed))) AS report
    FROM {judged_stock_feeds}
), stored AS (
    SELECT unnest(['daily', 'resend']) AS feed, event_date, failure_reason,
           struct_pack(*COLUMNS(* EXCLUDE (failure_reason))) AS report
    FROM {reports_after_resend}
)
SELECT 'inventory_' || coalesce(a.feed, b.feed) AS delivery,
       year(coalesce(a.event_date, b.event_date))::INT AS year,
       month(coalesce(a.event_date, b.event_date))::INT AS month,
       count(a.copy) AS delivered_rows,
       count(a.copy) FILTER (failure_reason = '') AS in_curated,
       count(a.copy) FILTER (failure_reason <> '') AS in_quarantine,
       count(*) FILTER (b.copy IS NULL) AS missing_rows,
       count(*) FILTER (a.copy IS NULL) AS other_rows
FROM (SELECT *, row_number() OVER (PARTITION BY feed, report) AS copy FROM sent) AS a
FULL JOIN (
    SELECT *, row_number() OVER (PARTITION BY feed, report ORDER BY failure_reason) AS copy
    FROM stored
) AS b ON a.feed = b.feed AND a.copy = b.copy AND a.report IS NOT DISTINCT FROM b.report
GROUP BY ALL
HAVING delivered_rows > 0
