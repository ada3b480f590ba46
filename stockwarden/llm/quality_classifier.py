"""A quality classifier: Friedman's regularised quadratic discriminant over text statistics.

Good and bad documents are each modelled as a Gaussian over transformed statistics. One Spark
aggregation over all labelled rows computes the moments. Each class covariance is shrunk towards the
pooled covariance and then towards the overall variances, and factored once. Scoring is a native
column expression with those factors as constants.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, exp, expr, lit

from stockwarden.llm.statistics import RATIOS, compute_text_statistics, with_labels
from stockwarden.sources.scratch import materialize

POOLING = 0.5
SHRINKAGE = 0.1

# A log transform for sizes and an arcsine square root for proportions bring both closer to normal.
FEATURES = (
    "log1p(n_words)",
    "log1p(mean_word_length)",
    *(f"asin(sqrt({name}))" for name in RATIOS if name.endswith("_share")),
)

# Keeps the covariance invertible when a feature is constant across the training rows.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """The row count, feature mean and feature covariance of one class."""

    rows: int
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        """The lower-triangular Cholesky factor L, where L L' = covariance."""
        return np.linalg.cholesky(self.covariance)

    def log_density(self, features_col: str) -> Column:
        """Return the log density of a feature array, omitting the constant all classes share."""
        centred = [
            f"({features_col}[{i}] - {mean!r}D)"
            for i, mean in enumerate(self.mean.tolist())
        ]
        whitened = [
            " + ".join(f"{weights[i]!r}D * {centred[i]}" for i in range(row + 1))
            for row, weights in enumerate(np.linalg.inv(self.cholesky).tolist())
        ]
        mahalanobis = expr(" + ".join(f"pow({term}, 2)" for term in whitened))
        return -0.5 * mahalanobis - float(np.log(np.diag(self.cholesky)).sum())


@dataclass(frozen=True)
class DiscriminantModel:
    """A fitted discriminant model. A class without training rows is None."""

    good: Gaussian | None
    bad: Gaussian | None

    def score(self, statistics: DataFrame) -> DataFrame:
        """Add `score`, the probability of the good class. Uses the prior if a class is missing."""
        good_count, bad_count = (
            gaussian.rows if gaussian else 0 for gaussian in (self.good, self.bad)
        )
        log_odds = lit(math.log((good_count + 1) / (bad_count + 1)))
        if self.good and self.bad:
            log_odds += self.good.log_density("features") - self.bad.log_density(
                "features"
            )
        with_features = statistics.withColumn("features", array(*map(expr, FEATURES)))
        return with_features.withColumn("score", 1 / (1 + exp(-log_odds))).drop(
            "features"
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> DataFrame:
    """Fit on the labelled documents, and return every row's text statistics with its `score`.

    A score depends only on the text and lies between 0 and 1, including for null, empty and very
    long texts and for null or duplicate ids. If either class has no labels, all rows get the
    smoothed proportion of good labels. Empty input returns no rows.
    """
    statistics = materialize(compute_text_statistics(docs))
    return fit_discriminant(with_labels(statistics, labels), pooling, shrinkage).score(
        statistics
    )


def fit_discriminant(
    labelled: DataFrame, pooling: float = POOLING, shrinkage: float = SHRINKAGE
) -> DiscriminantModel:
    """Fit the model on text statistics with a boolean `good` label column.

    `pooling` is the weight of the pooled covariance: 1 gives a linear discriminant. `shrinkage` is
    the weight of the overall variances, and must be positive.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("Pooling must lie in [0, 1] and shrinkage in (0, 1].")
    classes = _compute_class_moments(labelled)
    if len(classes) < 2:
        return DiscriminantModel(classes.get(True), classes.get(False))
    good, bad = classes[True], classes[False]
    good_prior = good.rows / (good.rows + bad.rows)
    pooled = good_prior * good.covariance + (1 - good_prior) * bad.covariance
    variances = (
        np.diag(pooled) + good_prior * (1 - good_prior) * (good.mean - bad.mean) ** 2
    )
    target = np.diag(np.maximum(variances, _MIN_VARIANCE))

    def regularise(gaussian: Gaussian) -> Gaussian:
        blended = (1 - pooling) * gaussian.covariance + pooling * pooled
        return Gaussian(
            gaussian.rows, gaussian.mean, (1 - shrinkage) * blended + shrinkage * target
        )

    return DiscriminantModel(regularise(good), regularise(bad))


def _compute_class_moments(labelled: DataFrame) -> dict[bool, Gaussian]:
    feature_names = [f"x{i}" for i in range(len(FEATURES))]
    pairs = combinations_with_replacement(feature_names, 2)
    features = labelled.selectExpr("good", *FEATURES).toDF("good", *feature_names)
    moments = features.groupBy("good").agg(
        count("*"),
        array(*map(avg, feature_names)),
        array(*(expr(f"avg({left} * {right})") for left, right in pairs)),
    )
    classes = {}
    for label, row_count, mean, second_moments in moments.collect():
        upper = np.zeros((len(feature_names), len(feature_names)))
        upper[np.triu_indices(len(feature_names))] = second_moments
        covariance = upper + np.triu(upper, 1).T - np.outer(mean, mean)
        classes[label] = Gaussian(row_count, np.array(mean), covariance)
    return classes
