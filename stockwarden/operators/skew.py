"""Skew-aware joins using key salting.

Hot keys are detected from a small sample. Sampling only affects partitioning: every row is
processed, and the results are the same whichever keys are detected.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from stockwarden.sources.files import parquet_row_count
from stockwarden.sources.scratch import materialize

SAMPLE_FRACTION = 0.01
MIN_SAMPLE_COUNT = 3

# Caps the size of the hot key broadcast. Any key beyond the cap holds under 1/10,000 of the rows
# and is treated as a regular key.
MAX_HOT_KEYS = 10_000

ROWS_PER_SALT = 50_000
MAX_SALTS = 10_000

# A single task can process this many rows regardless of skew.
MAX_UNSAMPLED_ROWS = 1_000_000
_MAX_FOOTERS = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Tell whether Spark sizes these rows within `spark.sql.autoBroadcastJoinThreshold`."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_single_task(df: DataFrame) -> bool:
    """Return whether `df` fits in a single task.

    The row count is also checked, since duplicates compress well and small files can hold many.
    """
    return fits_broadcast(df) and _row_count_upper_bound(df) <= MAX_UNSAMPLED_ROWS


def _row_count_upper_bound(df: DataFrame) -> int:
    """Return an upper bound on the row count.

    For projections and filters over a few Parquet files, read the footers to avoid a Spark job.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    files = df.inputFiles() if plan.nodeName() == "LogicalRelation" else []
    if 0 < len(files) <= _MAX_FOOTERS and all(
        file.endswith(".parquet") for file in files
    ):
        return sum(parquet_row_count(df.sparkSession, unquote(file)) for file in files)
    return df.count()


def sample_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key in a fixed-seed sample. Multiple uses in one plan share a single scan."""
    return (
        df.select(*keys).sample(fraction=SAMPLE_FRACTION, seed=1).groupBy(*keys).count()
    )


def find_frequent_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent keys, each with its number of salt buckets in `salts`.

    Every returned key was sampled several times, so it is guaranteed to be duplicated in `df`.
    """
    frequent_keys = sample_key_counts(df, keys).filter(f"count >= {MIN_SAMPLE_COUNT}")
    top_keys = frequent_keys.orderBy(desc("count"), *keys).limit(MAX_HOT_KEYS)
    salt_count_expr = f"int(least(ceil(count / {SAMPLE_FRACTION * ROWS_PER_SALT}), {MAX_SALTS})) AS salts"
    return top_keys.selectExpr(*keys, salt_count_expr)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that need multiple salts. If there are none, Spark eliminates joins to them."""
    return find_frequent_keys(df, keys).filter("salts > 1")


def with_salt_count(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the salt count `_salts`, which is null unless the key is hot. The join is null-safe.

    `hot_keys` is broadcast, so its size must be bounded, as the output of `find_hot_keys` is.
    """
    key_aliases = [f"_heavy_{key}" for key in keys]
    join_condition = expr(" AND ".join(f"{key} <=> _heavy_{key}" for key in keys))
    return df.join(
        broadcast(hot_keys.toDF(*key_aliases, "_salts")), join_condition, "left"
    ).drop(*key_aliases)


def salt_hot_keys(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Add `salt_col`, which splits each hot key's rows into buckets and is 0 for other keys.

    Salting by input partition ID also separates exact duplicates, and keeps salts deterministic
    across task retries regardless of row order.
    """
    salt_expr = expr("coalesce(pmod(spark_partition_id(), _salts), 0)")
    return (
        with_salt_count(df, hot_keys, keys)
        .withColumn(salt_col, salt_expr)
        .drop("_salts")
    )


def replicate_for_salts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Replicate each row once per salt value that `salt_hot_keys` can assign to its key."""
    exploded_salts = expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    return (
        with_salt_count(df, hot_keys, keys)
        .withColumn(salt_col, exploded_salts)
        .drop("_salts")
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` that has one row per join key.

    Uses a plain join if `lookup_df` can be broadcast or the input fits in one task. Otherwise both
    sides are shuffled, with hot keys salted and their lookup rows replicated for each salt.
    `probe` is an optional DataFrame with the same keys that is cheaper to scan, such as `df` before
    earlier joins. `tasks` sets the number of shuffle partitions, which is otherwise left to Spark.
    """
    probe = df if probe is None else probe
    if fits_broadcast(lookup_df) or fits_single_task(probe):
        return df.join(lookup_df, list(keys), how)
    hot_keys = materialize(find_hot_keys(probe, keys))
    salted_df = salt_hot_keys(df, hot_keys, keys, "_salt")
    salted_lookup_df = replicate_for_salts(lookup_df, hot_keys, keys, "_salt")
    if tasks:
        salted_df = salted_df.repartition(tasks, *keys, "_salt")
        salted_lookup_df = salted_lookup_df.repartition(tasks, *keys, "_salt")
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")
