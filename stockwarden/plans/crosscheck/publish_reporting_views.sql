SELECT 'vw_inventory_health' AS view_name, count(*) AS row_count FROM {inventory_health}
UNION ALL SELECT 'vw_stockout_rate_by_store', count(*) FROM {stockout_rate_by_store}
UNION ALL SELECT 'vw_stockout_rate_by_category', count(*) FROM {stockout_rate_by_category}
UNION ALL SELECT 'vw_products_below_reorder_threshold', count(*)
          FROM {products_below_reorder_threshold}
UNION ALL SELECT 'vw_sales_velocity', count(*) FROM {sales_velocity}
UNION ALL SELECT 'vw_inventory_coverage_days', count(*) FROM {inventory_coverage_days}
UNION ALL SELECT 'vw_revenue_at_risk', count(*) FROM {revenue_at_risk}
UNION ALL SELECT 'vw_supplier_delay_rate', count(*) FROM {supplier_delay_rate}
UNION ALL SELECT 'vw_latest_dq_status', count(*) FROM {table_scores}
UNION ALL SELECT 'vw_failed_rules_by_severity', count(*) FROM {failed_rules_by_severity}
UNION ALL SELECT 'vw_quarantine_summary', count(*) FROM {quarantine_summary}
UNION ALL SELECT 'vw_quality_score_trend', count(*) FROM {table_scores}
UNION ALL SELECT 'vw_dataset_freshness_status', count(*) FROM {dataset_freshness_status}
UNION ALL SELECT 'vw_row_count_anomaly', count(*) FROM {row_count_anomaly}
UNION ALL SELECT 'vw_row_level_quality_summary', count(*) FROM {row_level_quality_summary}
