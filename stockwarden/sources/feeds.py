"""Readers and type casting for Parquet feeds and plain-text export files."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockwarden.functions.parsing import PARSERS
from stockwarden.sources.files import child
from stockwarden.sources.schemas import (
    EXPORT_LINE_COLUMNS,
    RULE_RESULT_COLUMNS,
    Columns,
    Table,
    to_ddl,
)


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    null_exprs = [f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def read_feed(
    spark: SparkSession, folder: str, name: str, columns: Columns
) -> DataFrame:
    """Read `<name>.parquet`, a file or a folder of files, from the raw zone."""
    return spark.read.schema(to_ddl(columns)).parquet(child(folder, f"{name}.parquet"))


def read_rule_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rule results of earlier loads from the raw zone."""
    return read_feed(spark, folder, "dq_rule_history", RULE_RESULT_COLUMNS)


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read point-of-sale exports from the raw zone, one row per line of each file."""
    return read_feed(spark, folder, "export_lines", EXPORT_LINE_COLUMNS)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain-text export files with the columns of `read_export_lines`, plus `file_path`.

    Large files are read in parallel splits. `line_no` combines the split offset with the read
    order, so it increases monotonically within a file, with gaps, and needs no shuffle.
    """
    block_start = "CAST(_metadata.file_block_start AS decimal(18))"
    return spark.read.text(path).selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        f"{block_start} * {2**33} + monotonically_increasing_id() % {2**33} AS line_no",
        "value AS line",
        "_metadata.file_path",
    )


def cast_to_schema(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast string columns to their declared types; extra columns pass through unchanged."""
    cast_exprs = [
        f"{PARSERS[dtype](name)} AS {name}" for name, dtype in table.columns.items()
    ]
    extra_columns = [
        f"`{name}`" for name in raw_df.columns if name not in table.columns
    ]
    return raw_df.selectExpr(*cast_exprs, *extra_columns)


def filter_by_landing_time(
    df: DataFrame, after: datetime | None, until: datetime | None
) -> DataFrame:
    """Filter to rows with `after < landed_at <= until`. Either bound may be None."""
    if after:
        df = df.filter(col("landed_at") > after)
    return df.filter(col("landed_at") <= until) if until else df


def landing_time_boundaries(df: DataFrame, num_intervals: int) -> list[datetime]:
    """Split the landing time range of `df` into equal intervals and return their upper bounds."""
    time_range = df.selectExpr(
        "unix_micros(min(landed_at))", "unix_micros(max(landed_at))"
    )
    min_micros, max_micros = time_range.first()
    if min_micros is None:
        return []
    start = datetime.fromtimestamp(0, UTC) + timedelta(microseconds=min_micros)
    duration = timedelta(microseconds=max_micros - min_micros)
    return [start + duration * i // num_intervals for i in range(1, num_intervals + 1)]
