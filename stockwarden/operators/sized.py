"""Size shuffle partitions by row count to keep per-task memory bounded.

Spark sizes tasks by compressed bytes, and rows in memory can be twenty times as large.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from stockwarden.operators.rows import aggregate_by
from stockwarden.operators.skew import find_hot_keys, with_salt_count

ROWS_PER_TASK = 500_000


def num_partitions_for(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count for `row_count` rows, as a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(ceil(row_count / (ROWS_PER_TASK * cores)), 1)


def aggregate_high_cardinality(
    df: DataFrame,
    keys: Sequence[str],
    tasks: int,
    probe: DataFrame | None = None,
    **measures: str,
) -> DataFrame:
    """Run `aggregate_by` over `tasks` partitions, for keys that mostly have one or two rows.

    Map-side aggregation of such keys would hold a task's whole input in memory and barely reduce
    it, so only hot keys are aggregated before the shuffle. `probe` is an optional, cheaper
    DataFrame for finding hot keys that contains only a subset of the key columns.
    """
    probe = df.select(*keys) if probe is None else probe
    tagged_df = with_salt_count(df, find_hot_keys(probe, probe.columns), probe.columns)
    non_hot_df, hot_df = (
        tagged_df.filter(f"_salts IS {negation} NULL") for negation in ("", "NOT")
    )
    non_hot_aggregates = aggregate_by(
        non_hot_df.repartition(tasks, *keys), keys, **measures
    )
    return non_hot_aggregates.unionByName(aggregate_by(hot_df, keys, **measures))
