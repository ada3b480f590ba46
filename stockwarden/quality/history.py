"""Rule result history: record runs, get the latest results, and detect alerts."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag

from stockwarden.operators.ordered import with_lookback_columns
from stockwarden.operators.rows import aggregate_by
from stockwarden.operators.skew import skew_aware_join
from stockwarden.sources.scratch import materialize
from stockwarden.sources.stored import StoredTable

# Partitioning by run would write one small file per load, so runs are bucketed by a hash of their
# id. The bucket count is part of the storage layout.
RUN_BUCKETS = 16

BASELINE_RESULTS = 7
SPIKE_FACTOR = 3


def record_runs(history: StoredTable, results: DataFrame) -> None:
    """Write rule results, replacing all stored rows of the same runs so retries are idempotent."""

    def replace_runs(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        run_ids = materialize(new_df.select("ingest_run_id").distinct())
        return skew_aware_join(
            existing_df, run_ids, ["ingest_run_id"], "left_anti"
        ).unionByName(new_df)

    history.merge(_with_bucket(results), replace_runs)


def filter_unrecorded_runs(history: StoredTable, results: DataFrame) -> DataFrame:
    """Return the results of runs not yet in the history, reading only the relevant partitions."""
    existing_df = history.read_partitions(history.partitions_of(_with_bucket(results)))
    return results.join(
        existing_df.select("ingest_run_id").distinct(), "ingest_run_id", "anti"
    )


def _with_bucket(results: DataFrame) -> DataFrame:
    bucket = expr(f"int(pmod(xxhash64(ingest_run_id), {RUN_BUCKETS}))")
    return results.withColumn("run_bucket", bucket)


def latest_results(history: DataFrame) -> DataFrame:
    """Return all rows of each table's most recent check, including tied runs and duplicates."""
    latest_checks = materialize(
        aggregate_by(history, ["table_name"], checked_at="max(checked_at)")
    )
    return skew_aware_join(
        history, latest_checks, ["table_name", "checked_at"], "left_semi"
    ).select(
        "table_name",
        "rule_name",
        "ingest_run_id",
        "severity",
        "status",
        "failed_row_count",
        "checked_at",
    )


def detect_alerts(history: DataFrame) -> DataFrame:
    """Return the results where a rule starts failing or its failed row count spikes.

    The baseline is the mean of the rule's previous `BASELINE_RESULTS` results.
    """

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rowsBetween(-BASELINE_RESULTS, -1)
        return {
            "previous_status": lag("status").over(window),
            "earlier_failures": F.sum("failed_row_count").over(baseline_window),
            "earlier_checks": count("*").over(baseline_window),
        }

    rule_key = ["table_name", "rule_name"]
    order_columns = ["checked_at", "ingest_run_id"]
    results = history.drop("engine").distinct()
    lookback_df = with_lookback_columns(
        results, rule_key, order_columns, BASELINE_RESULTS, build_lookback_columns
    )
    return (
        lookback_df.filter("status = 'FAIL'")
        .selectExpr(
            *rule_key,
            "ingest_run_id",
            "checked_at",
            "severity",
            "failed_row_count",
            "try_divide(earlier_failures, earlier_checks) AS baseline_failed_rows",
            f"""CASE
                WHEN previous_status = 'PASS' THEN 'new_failure'
                WHEN failed_row_count * earlier_checks > {SPIKE_FACTOR} * earlier_failures
                    THEN 'spike'
            END AS alert_type""",
        )
        .filter("alert_type IS NOT NULL")
    )
