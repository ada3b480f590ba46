"""Exact, null-safe duplicate key detection in a single shuffle.

Hot keys found by sampling are known duplicates, so their rows never need to be shuffled to the
same task. `probe` is an optional DataFrame with the same keys that is cheaper to scan than `rows`.
Inputs small enough for a single task are not sampled.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, expr, lit, pmod, xxhash64

from stockwarden.operators.rows import aggregate_by
from stockwarden.operators.sized import num_partitions_for
from stockwarden.operators.skew import (
    SAMPLE_FRACTION,
    find_frequent_keys,
    fits_single_task,
    find_hot_keys,
    sample_key_counts,
    with_salt_count,
)
from stockwarden.sources.scratch import materialize

# Each month is split into one bucket per core, subject to these bounds on rows per bucket.
MIN_ROWS_PER_PART = 100_000
MAX_ROWS_PER_PART = 10_000_000


def flag_repeated(
    rows: DataFrame, keys: Sequence[str], flag: str, probe: DataFrame | None = None
) -> DataFrame:
    """Add the boolean column `flag`, which is true for every row with a duplicate key."""

    def flag_duplicates(df: DataFrame) -> DataFrame:
        # Leading with a hash lets the window sort compare one number instead of several strings.
        key_hash = xxhash64(*keys)
        return df.repartition(key_hash).withColumn(
            flag, _has_duplicate_key(key_hash, *keys)
        )

    probe = rows if probe is None else probe
    if fits_single_task(probe):
        return flag_duplicates(rows)
    return _flag_duplicates_with_skew(
        rows, materialize(find_hot_keys(probe, keys)), keys, flag, flag_duplicates
    )


def flag_repeated_by_month(
    rows: DataFrame, keys: Sequence[str], flag: str, probe: DataFrame | None = None
) -> DataFrame:
    """Like `flag_repeated`, but for month-partitioned writes. The first key must be a date.

    The shuffle that co-locates duplicates also distributes each month over a number of tasks based
    on its size, with rows sorted by key. Writing the result therefore needs no second shuffle.
    """

    def flag_duplicates(df: DataFrame, parts: DataFrame | None = None) -> DataFrame:
        with_month_df = df.withColumn("_month", _month_partition_key(keys))
        if parts is None:
            bucketed_df = with_month_df.withColumn("_part", F.hash("_month"))
        else:
            bucket_id = pmod(F.hash(*keys), coalesce("_parts", lit(1)))
            joined_df = with_month_df.join(broadcast(parts), "_month", "left")
            bucketed_df = joined_df.withColumn("_part", F.hash("_month", bucket_id))
        is_duplicate = _has_duplicate_key(*keys, "_part")
        return bucketed_df.repartition("_part").select(
            *rows.columns, is_duplicate.alias(flag)
        )

    probe = rows if probe is None else probe
    if fits_single_task(probe):
        return flag_duplicates(rows)
    skew_profile = materialize(profile_key_skew(probe, keys))
    hot_keys = skew_profile.filter("salts IS NOT NULL").select(*keys, "salts")
    bucket_counts = skew_profile.filter("salts IS NULL").select("_month", "_parts")
    return _flag_duplicates_with_skew(
        rows, hot_keys, keys, flag, partial(flag_duplicates, parts=bucket_counts)
    )


def keep_unique_key_rows(
    rows: DataFrame,
    keys: Sequence[str],
    cluster_by: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Keep only the rows whose key occurs exactly once.

    The result is partitioned and sorted by `cluster_by`, a subset of `keys`, so aggregations and
    windows on those columns need no further shuffle. Many frequent keys together could skew a
    partition, so all are dropped before the shuffle. The partition count scales with the row count.
    """
    probe = rows if probe is None else probe
    if fits_single_task(probe):
        clustered_df = rows.repartition(*cluster_by)
    else:
        tagged_df = with_salt_count(rows, find_frequent_keys(probe, keys), keys)
        num_partitions = num_partitions_for(rows.sparkSession, probe.count())
        clustered_df = (
            tagged_df.filter("_salts IS NULL")
            .drop("_salts")
            .repartition(num_partitions, *cluster_by)
        )
    key_window = Window.partitionBy(
        *cluster_by, *(key for key in keys if key not in cluster_by)
    )
    counted_df = clustered_df.withColumn("_copies", count("*").over(key_window))
    return counted_df.filter("_copies = 1").drop("_copies")


def profile_key_skew(probe: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys and the bucket count (`_parts`) for each `_month` from a single scan.

    Years have four digits, which bounds the number of months.
    """
    estimated_rows = f"sum(count) / {SAMPLE_FRACTION}D"
    cores = probe.sparkSession.sparkContext.defaultParallelism
    target_buckets = f"greatest(least({cores}, {estimated_rows} / {MIN_ROWS_PER_PART}), {estimated_rows} / {MAX_ROWS_PER_PART})"
    key_counts = sample_key_counts(probe, keys).withColumn(
        "_month", _month_partition_key(keys)
    )
    bucket_counts = aggregate_by(
        key_counts, ["_month"], _parts=f"int(ceil({target_buckets}))"
    )
    return find_hot_keys(probe, keys).unionByName(
        bucket_counts, allowMissingColumns=True
    )


def _flag_duplicates_with_skew(
    rows: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    flag: str,
    flag_duplicates: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Flag hot-key rows directly and apply `flag_duplicates` to the rest.

    Round-robin repartitioning balances the hot-key rows, even if they all come from one file.
    """
    (total_salts,) = hot_keys.selectExpr("sum(salts)").first()
    if total_salts is None:
        return flag_duplicates(rows)
    tagged_df = with_salt_count(rows, hot_keys, keys)
    non_hot_df, hot_df = (
        tagged_df.filter(f"_salts IS {negation} NULL").drop("_salts")
        for negation in ("", "NOT")
    )
    max_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rebalanced_df = hot_df.repartition(min(total_salts, max_partitions))
    return flag_duplicates(non_hot_df).unionByName(
        rebalanced_df.withColumn(flag, lit(True))
    )


def _month_partition_key(keys: Sequence[str]) -> Column:
    return expr(f"coalesce(unix_date(trunc({keys[0]}, 'month')), -1)")


def _has_duplicate_key(*key_cols: str | Column) -> Column:
    return count("*").over(Window.partitionBy(*key_cols)) > 1
