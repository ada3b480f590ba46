"""Rule results and table scores for a load.

Both are derived from reason counts: the row count per table and failure reason. This small
aggregate takes one pass over the data, regardless of the number of rules.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stockwarden.operators.rows import aggregate_by, union_all
from stockwarden.quality.rules import RULES
from stockwarden.quality.validation import REASON_SEPARATOR, with_failure_reason
from stockwarden.run import Run
from stockwarden.sources.lake import Lake
from stockwarden.sources.schemas import (
    FACTS,
    RULE_RESULT_COLUMNS,
    TABLE_SCORE_COLUMNS,
    TableProvider,
)

ENGINE = "PySpark"


def status(failure_condition: str) -> str:
    """Return SQL for a check's `status` column: FAIL if the SQL condition is true, else PASS."""
    return f"if({failure_condition}, 'FAIL', 'PASS') AS status"


def reason_counts(get_checked: TableProvider) -> DataFrame:
    """Count checked fact rows by table and failure reason, which is empty for passing rows."""
    return union_all(
        with_failure_reason(
            get_checked(table).groupBy("failures").count(), table
        ).selectExpr(
            f"'{table.name}' AS table_name", "failure_reason", "count AS row_count"
        )
        for table in FACTS
    )


def quarantine_reason_counts(lake: Lake) -> DataFrame:
    """Count a lake's quarantined rows by table and failure reason, like `reason_counts`."""
    reasons = union_all(
        lake.quarantine(table).read().select("table_name", "failure_reason")
        for table in FACTS
    )
    return aggregate_by(reasons, reasons.columns, row_count="count(*)")


def pass_fail_counts(counts: DataFrame) -> DataFrame:
    """Count the passed and failed rows of each fact table, including empty tables."""
    values_sql = ", ".join(f"('{table.name}', '', 0L)" for table in FACTS)
    zero_counts = counts.sparkSession.sql(
        f"VALUES {values_sql} AS t (table_name, failure_reason, row_count)"
    )
    return aggregate_by(
        zero_counts.unionByName(counts),
        ["table_name"],
        passed_rows="sum(if(failure_reason = '', row_count, 0))",
        failed_rows="sum(if(failure_reason = '', 0, row_count))",
    )


def rule_results(counts: DataFrame, run: Run) -> DataFrame:
    """Return one row per table and rule with its failed row count, even if that is 0."""
    values_sql = ", ".join(
        f"('{table.name}', '{rule.name}', '{rule.severity}', 0L)"
        for table, rules in RULES.items()
        for rule in rules
    )
    zero_counts = counts.sparkSession.sql(
        f"VALUES {values_sql} AS rules (table_name, rule_name, severity, row_count)"
    )
    failures = counts.filter("failure_reason <> ''").selectExpr(
        "table_name",
        f"explode(split(failure_reason, '{REASON_SEPARATOR}')) AS rule_name",
        "row_count",
    )
    rule_counts = aggregate_by(
        zero_counts.unionByName(failures, allowMissingColumns=True),
        ["table_name", "rule_name"],
        severity="max(severity)",
        failed_row_count="sum(row_count)",
    ).selectExpr("*", status("failed_row_count > 0"))
    audit_values = {
        "ingest_run_id": run.id,
        "engine": ENGINE,
        "checked_at": run.time_text,
    }
    results = rule_counts.withColumns(
        {name: lit(value) for name, value in audit_values.items()}
    )
    return results.select(*RULE_RESULT_COLUMNS)


def table_scores(results: DataFrame) -> DataFrame:
    """Score each table in each check by the fraction of its rules (not rows) that passed."""
    scores = aggregate_by(
        results,
        ["ingest_run_id", "table_name", "checked_at"],
        total_rules="count(*)",
        passed_rules="count_if(status = 'PASS')",
        failed_rules="count_if(status = 'FAIL')",
        quality_score="count_if(status = 'PASS') / count(*)",
    )
    return scores.select(*TABLE_SCORE_COLUMNS)
