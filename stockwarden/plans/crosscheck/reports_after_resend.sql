-- The stock reports in both zones of a lake that has loaded the resent ones last.
SELECT * EXCLUDE (landed_at, feed)
FROM {judged_stock_feeds}
WHERE failure_reason = '' OR feed = 'resend'
QUALIFY feed = max(feed) OVER (PARTITION BY date_trunc('month', event_date), failure_reason = '')
