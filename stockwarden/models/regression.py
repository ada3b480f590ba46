"""Fit a generalised linear model on historical data and evaluate it on a later holdout set."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from stockwarden.sources.files import child
from stockwarden.sources.scratch import materialize, temporary_folder

RIDGE_PENALTY = 1e-4
MAX_PASSES = 100
COEFFICIENT_TOLERANCE = 1e-4


class ConvergenceError(RuntimeError):
    """A model reached its iteration limit without converging, so its result is unreliable."""


@dataclass(frozen=True)
class BacktestResult:
    """Holdout predictions and their evaluation metrics."""

    predictions: DataFrame
    quality: dict[str, float | None]


def safe_log_scale(value_expr: str) -> str:
    """Return SQL for a log transform that is finite at 0 and treats nulls and negatives as 0."""
    return f"ln(0.1D + greatest({value_expr}, 0))"


def weekday_indicators(date_col: str) -> list[str]:
    """Return SQL expressions that one-hot encode the weekday, with Monday as the baseline."""
    return [f"int(weekday({date_col}) = {weekday})" for weekday in range(1, 7)]


def predict_held_out(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    family: str,
    output_cols: Sequence[str],
    weight: str = "1",
    offset: str | None = None,
) -> DataFrame:
    """Fit on the training rows and return `output_cols` and `prediction` for `held_out` rows.

    `features`, `label`, `weight` and `offset` are SQL expressions that must not evaluate to null.
    An offset is on the link scale and replaces the intercept. Each iteration aggregates a small
    matrix over all training rows; `ConvergenceError` is raised if the coefficients do not converge.
    If the label or all features are constant, predicts the mean label (0 without training rows).
    """
    with temporary_folder(df.sparkSession, "features") as temp_dir:
        feature_exprs = {f"x{i}": feature for i, feature in enumerate(features)}
        numeric_exprs = feature_exprs | {
            "label": label,
            "weight": weight,
            "base": offset or "0",
        }
        columns = [f"double({expr}) AS {name}" for name, expr in numeric_exprs.items()]
        prepared_df = materialize(
            df.selectExpr(*output_cols, "held_out", *columns), child(temp_dir, "cases")
        )

        variation_checks = (
            f"min({name}) < max({name}) AS {name}" for name in (*feature_exprs, "label")
        )
        train_stats = (
            prepared_df.filter("NOT held_out")
            .selectExpr("avg(label) AS mean", *variation_checks)
            .first()
        )
        varying_features = [name for name in feature_exprs if train_stats[name]]
        if varying_features and train_stats.label:
            assembled_df = prepared_df.withColumn(
                "features", array_to_vector(array(*varying_features))
            )
            model = _fit(
                assembled_df.filter("NOT held_out"),
                family,
                with_intercept=offset is None,
            )
            predictions = model.transform(assembled_df)
        else:
            predictions = prepared_df.withColumn(
                "prediction", lit(train_stats.mean or 0.0)
            )
        return materialize(
            predictions.filter("held_out").select(*output_cols, "prediction")
        )


def _fit(train_df: DataFrame, family: str, with_intercept: bool) -> Transformer:
    model = GeneralizedLinearRegression(
        family=family,
        weightCol="weight",
        offsetCol="base",
        fitIntercept=with_intercept,
        regParam=RIDGE_PENALTY,
        maxIter=MAX_PASSES,
        tol=COEFFICIENT_TOLERANCE,
    ).fit(train_df)
    if model.summary.numIterations >= MAX_PASSES:
        raise ConvergenceError(
            f"The {family} regression did not settle in {MAX_PASSES} passes."
        )
    return model


def backtest_probability(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    label_col: str,
    name: str,
) -> BacktestResult:
    """Backtest a logistic regression on binary `label_col`, with probabilities in column `name`."""
    predictions = predict_held_out(
        df, features, label_col, "binomial", [*keys, label_col]
    )
    labelled_df = predictions.selectExpr("prediction", f"double({label_col}) AS label")
    metrics = labelled_df.selectExpr(
        "count(*) AS cases",
        "avg(label) AS outcome_rate",
        "avg(pow(prediction - label, 2)) AS mean_squared_error",
        "var_pop(label) AS best_constant_squared_error",
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction")
    roc_auc = (
        evaluator.evaluate(labelled_df) if metrics.best_constant_squared_error else None
    )
    return BacktestResult(
        predictions.withColumnRenamed("prediction", name),
        metrics.asDict() | {"roc_area": roc_auc},
    )
