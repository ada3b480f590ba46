"""Compact the small files that appends leave in a table's partitions, without changing the data."""

from collections.abc import Collection
from dataclasses import replace
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    xxhash64,
)

from stockwarden.operators.rows import aggregate_by
from stockwarden.sources.stored import StoredTable

TARGET_BYTES = 128 * 2**20

# Compact a partition only when its file count exceeds this multiple of its target file count.
_MAX_FILE_COUNT_RATIO = 1.5


def file_counts(table: StoredTable) -> DataFrame:
    """Return the number of non-empty `files` and their total `bytes` for each partition."""
    df = table.read(with_files=True)
    files_df = df.select(*table.partition_columns, "file_path", "file_size").distinct()
    return aggregate_by(
        files_df, table.partition_columns, files="count(*)", bytes="sum(file_size)"
    )


def compact(table: StoredTable, target_bytes: int = TARGET_BYTES) -> set[str]:
    """Rewrite the partitions that have too many files, and return their names.

    Rows are first staged in the table's journal and verified against the table, so old files are
    deleted only once a verified copy exists, and the next run completes an interrupted compaction.
    Merged files can be much smaller than their inputs, so this repeats until no partition qualifies.
    """
    table.recover()
    if table.read().isEmpty():
        return set()
    merged_schema_df = table.spark.read.option("mergeSchema", True).parquet(table.path)
    table = replace(table, columns=dict(merged_schema_df.dtypes) | table.columns)

    compacted_partitions: set[str] = set()
    while target_counts := _target_file_counts(table, target_bytes):
        publish = partial(_publish, table, target_counts)
        verify = partial(_verify_compacted_copy, table, target_counts)
        table.journal.commit(
            table.read_partitions(target_counts), "compaction", publish, verify
        )
        compacted_partitions |= target_counts.keys()
    return compacted_partitions


def _target_file_counts(table: StoredTable, target_bytes: int) -> dict[str, int]:
    partition_stats = file_counts(table).selectExpr(
        "*", f"ceil(bytes / {target_bytes}) AS wanted"
    )
    fragmented_partitions = partition_stats.filter(
        f"files > {_MAX_FILE_COUNT_RATIO} * wanted"
    )
    return dict(
        fragmented_partitions.select(table.partition_name(), "wanted").collect()
    )


def _verify_compacted_copy(
    table: StoredTable, partitions: Collection[str], copy: DataFrame
) -> None:
    def compute_checksums(df: DataFrame) -> set:
        row_hash = xxhash64(*table.columns).cast("decimal(38, 0)")
        return set(
            df.groupBy(table.partition_name())
            .agg(count("*"), F.sum(row_hash))
            .collect()
        )

    if compute_checksums(copy) != compute_checksums(table.read_partitions(partitions)):
        raise RuntimeError(
            f"The rows of {table.path} differ from their compacted copy."
        )


def _publish(
    table: StoredTable, wanted: dict[str, int], copy: DataFrame, _label: str
) -> None:
    """Overwrite partitions from the staged copy with one task per target file, then verify them."""
    *task_offsets, num_tasks = accumulate(wanted.values(), initial=0)

    def lookup_by_partition(values: Collection[int]) -> Column:
        return map_from_arrays(lit(list(wanted)), lit(list(values)))[
            table.partition_name()
        ]

    row_hash = F.hash(spark_partition_id(), *table.columns)
    task_id = lookup_by_partition(task_offsets) + pmod(
        row_hash, lookup_by_partition(wanted.values())
    )
    repartitioned_df = copy.withColumn("_task", task_id).repartitionById(
        num_tasks, col("_task")
    )
    table.replace_partitions(repartitioned_df, arranged=True)
    _verify_compacted_copy(table, wanted, copy)
