"""Build a data quality report for a lake without reading raw feeds or modifying the lake."""

from pyspark.sql import DataFrame

from stockwarden.operators.rows import aggregate_by
from stockwarden.plans import control_totals
from stockwarden.quality import diagnostics, history
from stockwarden.quality.monitored import MonitoredLake
from stockwarden.reports.dashboards import overwrite_datasets
from stockwarden.reports.views import view
from stockwarden.sources.lake import Lake


def write_quality_report(lake: Lake, output_dir: str) -> DataFrame:
    """Overwrite the eight report datasets, then write and return a `summary` per fact table."""
    monitored = MonitoredLake(lake)
    rule_history = monitored.history()
    report = overwrite_datasets(
        output_dir,
        latest_dq_status=view("latest_dq_status", rule_results=rule_history),
        rule_status_latest=history.latest_results(rule_history),
        quality_score_trend=view("quality_score_trend", rule_results=rule_history),
        quality_alerts=history.detect_alerts(rule_history),
        failed_rules_by_severity=view(
            "failed_rules_by_severity", rule_results=monitored.rule_results()
        ),
        quarantine_summary=view(
            "quarantine_summary", reason_counts=monitored.reason_counts()
        ),
        quarantine_review_sample=diagnostics.sample_for_review(
            monitored.failing_reports()
        ),
        row_level_quality_summary=view(
            "row_level_quality_summary", inventory_outcomes=monitored.report_outcomes()
        ),
    )
    return overwrite_datasets(output_dir, summary=_summary(lake, report))["summary"]


def _summary(lake: Lake, report: dict[str, DataFrame]) -> DataFrame:
    table_key = ["table_name"]
    run_table_key = ["ingest_run_id", "table_name"]
    check_counts = aggregate_by(
        report["quality_score_trend"], table_key, recorded_checks="count(*)"
    )
    alert_counts = aggregate_by(
        report["quality_alerts"], run_table_key, alerts="count(*)"
    )
    top_reason_sql = "min(struct(-quarantined_rows, failure_reason)).failure_reason"
    top_reasons = aggregate_by(
        report["quarantine_summary"], table_key, top_failure_reason=top_reason_sql
    )
    row_counts = aggregate_by(
        control_totals.totals_by_table(lake),
        table_key,
        curated_rows="sum(row_count) FILTER (WHERE zone = 'curated')",
        quarantined_rows="sum(row_count) FILTER (WHERE zone = 'quarantine')",
    )
    scores = (
        lake.table_scores.read()
        .join(check_counts, table_key)
        .join(row_counts, table_key)
    )
    return (
        scores.join(alert_counts, run_table_key, "left")
        .join(top_reasons, table_key, "left")
        .selectExpr(
            *run_table_key,
            "checked_at",
            "quality_score",
            "recorded_checks",
            "coalesce(alerts, 0) AS alert_count",
            "curated_rows",
            "quarantined_rows",
            "try_divide(curated_rows, curated_rows + quarantined_rows) AS row_pass_rate",
            "top_failure_reason",
        )
    )
