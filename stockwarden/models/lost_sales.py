"""Estimation of sales lost to stockouts.

Expected sales are a store-product factor times a day factor. Iterative proportional fitting matches
the expected totals to actual in-stock sales for every pair and every day. Pair factors are derived
from the day factors, so only the day factors, one per calendar day, are held on the driver.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, split

from stockwarden.actions import cached
from stockwarden.analytics.stock import filter_as_of
from stockwarden.models.regression import ConvergenceError
from stockwarden.operators.rows import aggregate_by
from stockwarden.sources.schemas import INVENTORY, STORE_PRODUCT_KEY
from stockwarden.sources.scratch import materialize

# The fit targets a relative error of TOLERANCE, and fails if it has not reached
# REQUIRED_TOLERANCE after MAX_PASSES iterations.
TOLERANCE = 1e-8
REQUIRED_TOLERANCE = 1e-6
MAX_PASSES = 500
_ACCELERATION_HISTORY_SIZE = 30
_MAX_STEP_SIZE = 3.0


def estimate_lost_sales(inventory_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return each pair's stockout day count, with actual and expected sales on those days.

    A stockout is included only if its pair and its day each have at least one in-stock report.
    """
    sales_df = filter_as_of(inventory_df, as_of_date).select(
        *INVENTORY.key, "units_sold", "stockout_flag"
    )
    with cached(sales_df.dropna()) as reports_df:
        days_df = materialize(_index_in_stock_days(reports_df))
        pairs = materialize(
            _collect_days_by_pair(reports_df.join(days_df, "event_date"))
        )
    factors = fit_day_factors(
        _sum_by_day(days_df, "sold"), partial(_expected_by_day, pairs)
    )
    return _with_factors(pairs.filter("size(stockouts) > 0"), factors).selectExpr(
        *STORE_PRODUCT_KEY,
        "bigint(size(stockouts)) AS stockout_days",
        "sold_units",
        f"pair_factor * {_sum_day_factors('stockouts')} AS expected_units",
    )


def _index_in_stock_days(reports_df: DataFrame) -> DataFrame:
    """Return a zero-based `day` index and total units `sold` per date with in-stock reports."""
    totals_df = aggregate_by(
        reports_df.filter("NOT stockout_flag"), ["event_date"], sold="sum(units_sold)"
    )
    return totals_df.selectExpr(
        "*", "row_number() OVER (ORDER BY event_date) - 1 AS day"
    )


def _collect_days_by_pair(indexed_reports_df: DataFrame) -> DataFrame:
    """Aggregate to one row per pair ever in stock, so each iteration shuffles only daily sums."""
    return aggregate_by(
        indexed_reports_df,
        STORE_PRODUCT_KEY,
        stocked="collect_list(day) FILTER (WHERE NOT stockout_flag)",
        total="sum(units_sold) FILTER (WHERE NOT stockout_flag)",
        stockouts="collect_list(day) FILTER (WHERE stockout_flag)",
        sold_units="sum(units_sold) FILTER (WHERE stockout_flag)",
    ).filter("total IS NOT NULL")


def _sum_by_day(df: DataFrame, column: str) -> np.ndarray:
    """Sum `column` by `day` and collect the totals in day order."""
    totals = aggregate_by(df, ["day"], units=f"sum({column})").collect()
    return np.array([total for _day, total in sorted(totals)])


def _sum_day_factors(days_column: str) -> str:
    return f"aggregate({days_column}, 0D, (so_far, day) -> so_far + day_factors[day])"


def _with_factors(pairs: DataFrame, factors: np.ndarray) -> DataFrame:
    """Add `day_factors` and the `pair_factor` that matches expected to actual in-stock sales."""
    # Pass a single string literal, which Spark constant-folds, to avoid one JVM call per day.
    factors_array = split(lit(",".join(map(str, factors))), ",").try_cast(
        "array<double>"
    )
    return pairs.withColumn("day_factors", factors_array).selectExpr(
        "*",
        f"coalesce(try_divide(total, {_sum_day_factors('stocked')}), 0) AS pair_factor",
    )


def _expected_by_day(pairs: DataFrame, factors: np.ndarray) -> np.ndarray:
    pair_days_df = _with_factors(pairs, factors).selectExpr(
        "pair_factor", "explode(stocked) AS day"
    )
    return factors * _sum_by_day(pair_days_df, "pair_factor")


def fit_day_factors(
    daily_sales: np.ndarray, compute_expected: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Fit day factors so that `compute_expected(factors)` matches `daily_sales`.

    Each call to `compute_expected` is a full pass over the data, so Anderson acceleration
    extrapolates from recent residuals. This needs far fewer passes than plain fixed-point iteration.
    """
    factors = daily_sales.copy()
    has_sales = daily_sales > 0
    if not has_sales.any():
        return factors
    log_factors = np.zeros(has_sales.sum())
    iterates, residuals = [], []
    for _iteration in range(MAX_PASSES):
        factors[has_sales] = np.exp(log_factors)
        residual = np.log(daily_sales[has_sales] / compute_expected(factors)[has_sales])
        if np.abs(residual).max() < TOLERANCE:
            return factors
        iterates = [*iterates[-_ACCELERATION_HISTORY_SIZE:], log_factors + residual]
        residuals = [*residuals[-_ACCELERATION_HISTORY_SIZE:], residual]
        weights = np.linalg.lstsq(np.diff(residuals, axis=0).T, residual, rcond=1e-10)[
            0
        ]
        step = -np.diff(iterates, axis=0).T @ weights
        log_factors = iterates[-1] + step / max(
            1.0, np.abs(step).max() / _MAX_STEP_SIZE
        )
    if not (error := np.abs(residual).max()) < REQUIRED_TOLERANCE:
        raise ConvergenceError(
            f"After {MAX_PASSES} passes, day factors are off by {error:.1e}."
        )
    return factors
