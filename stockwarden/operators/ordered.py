"""Order-dependent calculations over groups that are too large for one task.

A standard window processes a whole group in one task. These operators range-partition the rows
into sorted slices of similar size, process them in parallel, and carry a few rows or subtotals
across slice boundaries. Slices are materialised so that downstream steps and task retries see the
same boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    row_number,
)

from stockwarden.operators.rows import aggregate_by
from stockwarden.sources.scratch import materialize

Order = Sequence[str | Column]


def _materialise_slices(
    df: DataFrame, order_by: Order, num_slices: int | None = None
) -> DataFrame:
    """Materialise sorted range partitions with a `_slice` ID and consecutive `_place` positions."""
    partitioned_df = (
        df.repartitionByRange(num_slices, *order_by)
        if num_slices
        else df.repartitionByRange(*order_by)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*order_by)
    position_exprs = [
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _place",
    ]
    return materialize(sorted_df.selectExpr("*", *position_exprs))


def _slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("_slice", *keys).orderBy("_place")


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, num_slices: int | None = None
) -> DataFrame:
    """Add a gapless, 1-based global row number, sorting by `order_by` in `num_slices` tasks."""
    sliced_df = _materialise_slices(df, order_by, num_slices)
    slice_stats = sliced_df.groupBy("_slice").agg(
        count("*").alias("size"), F.max("_place").alias("last")
    )
    # One row per slice: both the window and the broadcast are bounded by the number of tasks.
    offsets = slice_stats.selectExpr(
        "_slice", "sum(size) OVER (ORDER BY _slice) - last AS _shift"
    )
    joined_df = sliced_df.join(broadcast(offsets), "_slice")
    return joined_df.selectExpr(*df.columns, f"_place + _shift AS {output_col}")


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, amount_cols: Sequence[str]
) -> DataFrame:
    """Add an inclusive running sum `<amount>_so_far` and a total `<amount>_total` per group.

    Keys and amounts must not be null. If `keys` is empty, all rows form one group.
    """
    sliced_df = _materialise_slices(df, [*keys, *order_by])
    subtotals = sliced_df.groupBy("_slice", *keys).agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    running_frame = (Window.unboundedPreceding, Window.currentRow)

    offset_cols, total_cols = [], []
    for name in amount_cols:
        for output_col, frame in (
            (f"{name}_so_far", running_frame),
            (f"{name}_total", full_frame),
        ):
            other_slices_sum = F.sum(name).over(group_window.rowsBetween(*frame)) - col(
                name
            )
            local_sum = F.sum(name).over(_slice_window(keys).rowsBetween(*frame))
            offset_cols.append(other_slices_sum.alias(f"_{output_col}"))
            total_cols.append(
                (local_sum + coalesce(f"_{output_col}", lit(0))).alias(output_col)
            )

    # Only groups that cross a slice boundary need offsets, leaving at most two rows per slice.
    slice_count = (
        count("*").over(group_window.rowsBetween(*full_frame)).alias("_slices")
    )
    offsets = subtotals.select("_slice", *keys, slice_count, *offset_cols).filter(
        "_slices > 1"
    )
    joined_df = sliced_df.join(broadcast(offsets), ["_slice", *keys], "left")
    return joined_df.select(*df.columns, *total_cols)


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    max_lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that look back at most `max_lookback` rows within each group of `keys`.

    The first `max_lookback` rows of a slice depend on earlier slices. They are computed separately,
    using only the first and last `max_lookback` rows of every slice.
    """
    local_window = _slice_window(keys)
    boundary_flags = {
        "_head": row_number().over(local_window) <= max_lookback,
        "_tail": lead("_place", max_lookback).over(local_window).isNull(),
    }
    flagged_df = _materialise_slices(df, [*keys, *order_by]).withColumns(boundary_flags)
    group_window = Window.partitionBy(*keys).orderBy("_place")
    head_df = (
        flagged_df.filter("_head OR _tail")
        .withColumns(build_columns(group_window))
        .filter("_head")
    )
    remaining_df = flagged_df.withColumns(build_columns(local_window)).filter(
        "NOT _head"
    )
    return remaining_df.unionByName(head_df).drop("_slice", "_place", *boundary_flags)


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight: str = "1",
) -> DataFrame:
    """Compute the exact median of each group that has non-null values. Keys must not be null.

    `weight` is each row's frequency. Spark's built-in `median` would hold all distinct values of
    a group in a single task's memory.
    """
    value_counts = aggregate_by(
        df.filter(f"{value_col} IS NOT NULL"),
        [*keys, value_col],
        count=f"sum({weight})",
    )
    cumulative_counts = with_running_totals(value_counts, keys, [value_col], ["count"])
    middle_values = cumulative_counts.filter(
        "count_total BETWEEN 2 * (count_so_far - count) AND 2 * count_so_far"
    )
    return middle_values.groupBy(*keys).agg(
        expr(f"min({value_col}) / 2 + max({value_col}) / 2 AS {output_col}")
    )
