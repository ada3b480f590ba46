"""Anomaly detection for inventory reports that pass all validation rules.

Signals measure each report's deviation from its store-product baseline. Their covariance is
estimated across all reports, and a report's score is its Mahalanobis distance: roughly, the number
of standard deviations from the mean.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from stockwarden.analytics.stock import previous_day_value
from stockwarden.sources.schemas import INVENTORY
from stockwarden.sources.scratch import materialize

ANOMALY_THRESHOLD = 7.0

# Standard deviation floor, so changes of about 10% are never flagged, even in low-variance signals.
_MIN_SPREAD = 0.1


def _deviation_from_median(expr: str) -> str:
    return f"{expr} - median({expr}) OVER (PARTITION BY store_id, product_id)"


# Signals are log-scaled. Low stock is normal, as are low sales on a stockout day.
_SIGNALS = {
    "unusual_sales": f"greatest({_deviation_from_median('log1p(units_sold)')}, if(stockout_flag, 0, NULL))",
    "unusual_price": _deviation_from_median("ln(price)"),
    "unusual_forecast": _deviation_from_median(
        "sign(demand_forecast) * log1p(abs(demand_forecast))"
    ),
    "excess_stock": f"greatest({_deviation_from_median('log1p(inventory_on_hand)')}, 0)",
    "stock_lost_overnight": (
        f"greatest({previous_day_value('log1p(available_stock)')} - log1p(inventory_on_hand), 0)"
    ),
    "negative_order": "log1p(greatest(-units_ordered, 0))",
}


@dataclass(frozen=True)
class _WhiteningTransform:
    """The signal means and the matrix that decorrelates and scales the signals to unit variance."""

    centre: np.ndarray
    whitening: np.ndarray

    @classmethod
    def learn(cls, signals_df: DataFrame) -> Self:
        signal_pairs = combinations_with_replacement(_SIGNALS, 2)
        moment_exprs = [
            *_SIGNALS,
            *(f"{left} * {right}" for left, right in signal_pairs),
        ]
        moments = signals_df.selectExpr(
            *(f"coalesce(avg({expr}), 0)" for expr in moment_exprs)
        ).first()
        n_signals = len(_SIGNALS)
        means = np.array(moments[:n_signals])
        second_moments = np.zeros((n_signals, n_signals))
        second_moments[np.triu_indices(n_signals)] = moments[n_signals:]
        eigenvalues, eigenvectors = np.linalg.eigh(
            second_moments - np.outer(means, means), UPLO="U"
        )
        return cls(
            means, eigenvectors / np.sqrt(eigenvalues + _MIN_SPREAD**2) @ eigenvectors.T
        )

    def score(self, signals_df: DataFrame) -> DataFrame:
        centred = [
            f"({name} - {mean}D)"
            for name, mean in zip(_SIGNALS, self.centre, strict=True)
        ]
        z_scores = [
            " + ".join(
                f"{weight}D * {expr}" for weight, expr in zip(row, centred, strict=True)
            )
            + f" AS z_{name}"
            for name, row in zip(_SIGNALS, self.whitening, strict=True)
        ]
        sum_of_squares = " + ".join(f"z_{name} * z_{name}" for name in _SIGNALS)
        magnitudes = ", ".join(
            f"struct(abs(z_{name}) AS size, '{name}' AS name)" for name in _SIGNALS
        )
        return signals_df.selectExpr("*", *z_scores).selectExpr(
            *signals_df.columns,
            f"sqrt({sum_of_squares}) AS anomaly_score",
            f"greatest({magnitudes}).name AS main_signal",
            f"anomaly_score > {ANOMALY_THRESHOLD} AS is_anomaly",
        )


def score_anomalies(inventory_df: DataFrame) -> DataFrame:
    """Compute each curated report's anomaly score and its top contributing signal."""
    value_columns = [
        "inventory_on_hand",
        "units_sold",
        "units_ordered",
        "demand_forecast",
        "price",
    ]
    signal_exprs = [
        f"coalesce({signal}, 0) AS {name}" for name, signal in _SIGNALS.items()
    ]
    signals_df = materialize(
        inventory_df.selectExpr(*INVENTORY.key, *value_columns, *signal_exprs)
    )
    # Extreme outliers inflate the variance and mask smaller ones, so refit on the inliers.
    inliers_df = (
        _WhiteningTransform.learn(signals_df).score(signals_df).filter("NOT is_anomaly")
    )
    return _WhiteningTransform.learn(inliers_df).score(signals_df).drop(*_SIGNALS)
