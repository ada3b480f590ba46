WITH stock AS (
    SELECT *
    FROM (
        SELECT *, 1 AS run FROM {passed_inventory}
        UNION ALL
        SELECT *, 2 FROM {passed_resend}
    )
    QUALIFY run = max(run) OVER (PARTITION BY date_trunc('month', event_date))
), held AS (
    SELECT *
    FROM (
        SELECT 'inventory_daily' AS table_name, failure_reason FROM {judged_resend}
        UNION ALL SELECT 'purchase_orders', failure_reason FROM {judged_orders}
        UNION ALL SELECT 'shipments', failure_reason FROM {judged_shipments}
    )
    WHERE failure_reason <> ''
), changed_by_resend (object_name, resent_count) AS (
    SELECT 'inventory_daily', count(*) FROM stock
    UNION ALL SELECT 'quarantine_inventory_daily', count(*)
              FROM held WHERE table_name = 'inventory_daily'
    UNION ALL SELECT 'vw_inventory_health', count(*) FROM stock
    UNION ALL SELECT 'vw_stockout_rate_by_store', count(DISTINCT store_id) FROM stock
    UNION ALL SELECT 'vw_stockout_rate_by_category', count(*)
              FROM (SELECT DISTINCT category FROM stock)
    UNION ALL SELECT 'vw_products_below_reorder_threshold', count(*)
              FROM stock JOIN {product_rows} USING (product_id)
              WHERE inventory_on_hand <= level
    UNION ALL SELECT 'vw_sales_velocity', count(*)
              FROM (SELECT DISTINCT product_id, category FROM stock)
    UNION ALL SELECT 'vw_inventory_coverage_days', count(*)
              FROM (SELECT DISTINCT store_id, product_id FROM stock)
    UNION ALL SELECT 'vw_revenue_at_risk', count(*)
              FROM (SELECT DISTINCT store_id, product_id, category FROM stock)
    UNION ALL SELECT 'vw_failed_rules_by_severity', count(*)
              FROM (
                  SELECT DISTINCT table_name, severity
                  FROM held JOIN {rule_results} USING (table_name)
                  WHERE list_contains(string_split(failure_reason, '; '), rule_name)
              )
    UNION ALL SELECT 'vw_quarantine_summary', count(*) FROM (SELECT DISTINCT * FROM held)
    UNION ALL SELECT 'vw_dataset_freshness_status', least(count(*), 1) FROM stock
    UNION ALL SELECT 'vw_row_count_anomaly', count(DISTINCT event_date) FROM stock
), first_load AS (
    SELECT table_name AS object_name, 'table' AS object_type, area, row_count
    FROM {register_lake_catalog}
    UNION ALL
    SELECT view_name, 'view',
           if(view_name IN ('vw_latest_dq_status', 'vw_failed_rules_by_severity',
                            'vw_quarantine_summary', 'vw_quality_score_trend',
                            'vw_dataset_freshness_status', 'vw_row_count_anomaly',
                            'vw_row_level_quality_summary'), 'quality', 'curated'),
           row_count
    FROM {publish_reporting_views}
)
SELECT object_name, object_type, area, coalesce(resent_count, row_count) AS row_count
FROM first_load
LEFT JOIN changed_by_resend USING (object_name)
