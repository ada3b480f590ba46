"""Stockout and late delivery risk models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from stockwarden.analytics.stock import DAILY_WINDOW, day_range_window, filter_as_of
from stockwarden.models.demand import DISCOUNT_SHARE
from stockwarden.models.regression import (
    BacktestResult,
    backtest_probability,
    safe_log_scale,
    weekday_indicators,
)
from stockwarden.operators.rows import aggregate_by
from stockwarden.operators.skew import skew_aware_join
from stockwarden.sources.masters import supplier_terms
from stockwarden.sources.schemas import INVENTORY
from stockwarden.sources.scratch import materialize

RISK_DAYS = 7

# Risk decreases with days of cover; knots at 3, 7 and 14 days allow the slope to change.
_STOCKOUT_FEATURES = (
    *(safe_log_scale(f"greatest(cover_days, {days})") for days in (0, 3, 7, 14)),
    safe_log_scale("daily_sales"),
    safe_log_scale("1 + ordered_this_week / (daily_sales + 0.1D)"),
    "recent_stockout_rate",
    "stockouts_so_far / (days_so_far + 7)",
    "1 / days_so_far",
    "int(cover_days IS NULL)",
    DISCOUNT_SHARE,
)

NUM_FOLDS = 5
# Smoothing weight: above this many orders, a supplier's own late rate outweighs the global rate.
PRIOR_ORDERS = 10


def backtest_stockout_risk(
    inventory: DataFrame, held_out_from: date, last_day: date
) -> BacktestResult:
    """Backtest the probability of a stockout within `RISK_DAYS` for in-stock store-product pairs.

    Features use no future data. Training ends early enough for all its labels to be known before
    `held_out_from`, and the holdout ends early enough for its labels to be known on `last_day`.
    """
    horizon = timedelta(days=RISK_DAYS)
    closing_stock = (
        "coalesce(available_stock, inventory_on_hand - coalesce(units_sold, 0))"
    )
    features_df = filter_as_of(inventory, last_day).selectExpr(
        "*",
        f"event_date >= DATE'{held_out_from}' AS held_out",
        f"any(stockout_flag) {day_range_window(1, RISK_DAYS)} IS TRUE AS ran_out",
        f"avg(units_sold) {day_range_window(-27)} AS daily_sales",
        f"avg(int(stockout_flag IS TRUE)) {day_range_window(-27)} AS recent_stockout_rate",
        f"sum(greatest(units_ordered, 0)) {day_range_window(-6)} AS ordered_this_week",
        f"count_if(stockout_flag) OVER ({DAILY_WINDOW}) AS stockouts_so_far",
        f"count(*) OVER ({DAILY_WINDOW}) AS days_so_far",
    )
    labelled_df = (
        filter_as_of(features_df, last_day - horizon)
        .filter(
            f"NOT stockout_flag AND (held_out OR event_date < DATE'{held_out_from - horizon}')"
        )
        .selectExpr("*", f"{closing_stock} / (daily_sales + 0.1D) AS cover_days")
    )
    return backtest_probability(
        labelled_df, _STOCKOUT_FEATURES, INVENTORY.key, "ran_out", "risk"
    )


def backtest_late_delivery(
    orders: DataFrame, shipments: DataFrame, suppliers: DataFrame, held_out_from: date
) -> BacktestResult:
    """Backtest late delivery probability for current orders, using features known at order time.

    Training uses the orders that were both placed and delivered before `held_out_from`.
    """
    arrivals = aggregate_by(shipments, ["po_id"], arrival="min(received_date)")
    labelled_df = materialize(
        orders.join(arrivals, "po_id")
        .dropna(subset=["order_date", "expected_delivery_date", "arrival"])
        .selectExpr("*", f"order_date >= DATE'{held_out_from}' AS held_out")
        .filter(f"held_out OR arrival < DATE'{held_out_from}'")
        .selectExpr(
            "po_id",
            "supplier_id",
            "order_qty",
            "order_date",
            "held_out",
            "datediff(expected_delivery_date, order_date) AS promised_days",
            "arrival > expected_delivery_date AS was_late",
            f"if(held_out, -1, pmod(xxhash64(po_id), {NUM_FOLDS})) AS fold",
        )
    )
    features = [
        "ln(late_rate / (1 - late_rate))",
        "stated_late_rate",
        safe_log_scale("order_qty"),
        "int(order_qty IS NULL)",
        safe_log_scale("promised_days"),
        *weekday_indicators("order_date"),
    ]
    encoded_df = skew_aware_join(
        labelled_df,
        _compute_out_of_fold_late_rates(labelled_df, suppliers),
        ["supplier_id", "fold"],
    )
    keys = ["po_id", "supplier_id"]
    return backtest_probability(
        encoded_df, features, keys, "was_late", "late_probability"
    )


def _compute_out_of_fold_late_rates(
    labelled_df: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute a smoothed late rate per supplier and fold from training orders in the other folds.

    Excluding an order's own fold prevents target leakage. Holdout orders use all training folds.
    """
    train_df = labelled_df.filter("NOT held_out")
    (global_late_rate,) = train_df.selectExpr(
        "(count_if(was_late) + 1) / (count(*) + 2)"
    ).first()
    fold_counts = aggregate_by(
        labelled_df,
        ["supplier_id", "fold"],
        known="count_if(NOT held_out)",
        late="count_if(was_late AND NOT held_out)",
    )
    oof_late_count = "sum(late) OVER (PARTITION BY supplier_id) - late"
    oof_order_count = "sum(known) OVER (PARTITION BY supplier_id) - known"
    has_valid_score = "reliability_score BETWEEN 0 AND 1"
    return materialize(
        fold_counts.join(supplier_terms(suppliers), "supplier_id", "left").selectExpr(
            "supplier_id",
            "fold",
            f"({oof_late_count} + {PRIOR_ORDERS * global_late_rate}D) / ({oof_order_count} + {PRIOR_ORDERS}) AS late_rate",
            f"if({has_valid_score}, 1 - reliability_score, {global_late_rate}D) AS stated_late_rate",
        )
    )
