"""Route checked rows to the curated and quarantine zones and add each zone's metadata columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, month, year

from stockwarden.quality.validation import FAILED, PASSED, with_failure_reason
from stockwarden.run import Run
from stockwarden.sources.schemas import Table


def with_month(df: DataFrame, table: Table) -> DataFrame:
    """Add the table's year and month partition columns; both are null if the date is null."""
    year_column, month_column = table.month_columns
    return df.withColumns(
        {year_column: year(table.dated_by), month_column: month(table.dated_by)}
    )


def with_audit_columns(df: DataFrame, table: Table, run: Run) -> DataFrame:
    """Add the partition columns, the run id and timestamp, and an empty `failure_reason`."""
    audit_values = {
        "ingest_run_id": run.id,
        "processed_at": run.started_at,
        "failure_reason": "",
    }
    return with_month(df, table).withColumns(
        {name: lit(value) for name, value in audit_values.items()}
    )


def with_quarantine_columns(checked_df: DataFrame, table: Table, run: Run) -> DataFrame:
    """Add the quarantine columns: `failure_reason`, `table_name` and `failed_at`.

    An existing `failed_at` from an earlier run is preserved.
    """
    failed_at = lit(run.time_text)
    if "failed_at" in checked_df.columns:
        failed_at = coalesce("failed_at", failed_at)
    annotated_df = with_failure_reason(checked_df, table)
    return annotated_df.withColumns(
        {"table_name": lit(table.name), "failed_at": failed_at}
    )


def curated_rows(checked_df: DataFrame, table: Table, run: Run) -> DataFrame:
    """Return the passing rows with the audit columns for the curated zone."""
    return with_audit_columns(checked_df.filter(PASSED), table, run)


def quarantine_rows(checked_df: DataFrame, table: Table, run: Run) -> DataFrame:
    """Return the failing rows with the audit and quarantine columns."""
    return with_quarantine_columns(
        with_audit_columns(checked_df.filter(FAILED), table, run), table, run
    )
