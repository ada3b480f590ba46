"""DataFrame helpers for aggregation, unions and deduplication."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def aggregate_by(df: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    """Group by `keys` and compute SQL aggregates, using each keyword as the column alias."""
    aggregates = [expr(f"{measure} AS {name}") for name, measure in measures.items()]
    return df.groupBy(*keys).agg(*aggregates)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row without a cross join."""
    unioned_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), single_row_dfs
    )
    return aggregate_by(
        unioned_df, [], **{name: f"max({name})" for name in unioned_df.columns}
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], first_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the greatest row per key by `first_by`, breaking ties on the other columns in order.

    Nulls sort lowest, and the result is independent of row order. Partial aggregation means each
    task shuffles only one row per key, even for hot keys.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *first_by)]
    deduplicated_df = aggregate_by(
        df, keys, _row=f"max(struct({', '.join([*first_by, *tiebreak_cols])}))"
    )
    return deduplicated_df.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
