"""Daily sales forecasts for each store-product pair."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from stockwarden.analytics.stock import DAILY_WINDOW, filter_as_of
from stockwarden.models.regression import (
    BacktestResult,
    safe_log_scale,
    predict_held_out,
)
from stockwarden.operators.rows import aggregate_by
from stockwarden.sources.schemas import INVENTORY, STORE_PRODUCT_KEY

# A pair's observed sales outweigh the prior once it has more than this many days of data.
PRIOR_DAYS = 5

# Values above this multiple of a pair's baseline (e.g. a barcode in a quantity field) are capped
# for training, and down-weighted according to how far they exceed the cap.
OUTLIER_RATIO = 20

# Standard deviation of log sales above which most of a discount or weekend effect applies.
_FULL_SWING = 0.2

DISCOUNT_SHARE = "least(greatest(discount, 0), 100) / 100"
IS_WEEKEND = "weekday(event_date) >= 5"

SMOOTHING_FACTORS = tuple(tenths / 10 for tenths in range(1, 10))
# Errors within this ratio of the minimum count as ties, so rounding never determines the factor.
EQUAL_ERROR_RATIO = 1.000000001


def _leave_one_out_mean(partition_by: str, prior: str) -> str:
    """Build SQL for a group's weighted mean of observed demand, shrunk towards a prior.

    The current row is excluded to prevent target leakage.
    """
    weighted_demand = "coalesce(weight * demand, 0)"
    demand_sum = (
        f"sum({weighted_demand}) OVER (PARTITION BY {partition_by}) - {weighted_demand}"
    )
    weight_sum = f"sum(weight) OVER (PARTITION BY {partition_by}) - weight"
    prior_weight = f"if({prior} IS NULL, 0, {PRIOR_DAYS})"
    return f"try_divide({demand_sum} + {prior_weight} * coalesce({prior}, 0), {weight_sum} + {prior_weight})"


def _log_ratio_to_baseline(units: str, max_ratio: float) -> str:
    """Build SQL for the clipped log ratio of `units` to the pair's baseline sales."""
    ratio = f"coalesce(({units} + 0.1D) / (usual_units + 0.1D), 1)"
    return f"ln(least(greatest({ratio}, 1 / {max_ratio}), {max_ratio}))"


def _build_demand_dataset(
    reports_df: DataFrame, last_training_day: date, outlier_ratio: float
) -> DataFrame:
    """Return `held_out` reports and those with observed `demand`, plus per-pair baseline sales."""
    pair_key = ", ".join(STORE_PRODUCT_KEY)
    units_cap = (
        f"{outlier_ratio} * exp(avg(log1p(known_units)) OVER (PARTITION BY {pair_key}))"
    )
    forecast_cap = f"{outlier_ratio} * exp(avg(log1p(stated)) OVER ({DAILY_WINDOW}))"
    log_stddev = f"stddev(log1p(demand)) OVER (PARTITION BY {pair_key})"
    overall_baseline = _leave_one_out_mean(pair_key, "usual_forecast")
    day_type_baseline = _leave_one_out_mean(f"{pair_key}, {IS_WEEKEND}", "usual_units")
    return (
        reports_df.selectExpr(
            "*",
            f"event_date > DATE'{last_training_day}' AS held_out",
            "if(NOT held_out AND NOT stockout_flag, units_sold, NULL) AS known_units",
            "if(demand_forecast >= 0, demand_forecast, NULL) AS stated",
        )
        .selectExpr(
            "*", f"{units_cap} AS most_units", f"{forecast_cap} AS most_forecast"
        )
        .selectExpr(
            "*",
            "if(stated > most_forecast, most_forecast, stated) AS forecast",
            "if(known_units > most_units, most_units, known_units) AS demand",
            """CASE WHEN known_units > most_units THEN most_units / known_units
                ELSE int(known_units IS NOT NULL) END AS weight""",
        )
        .selectExpr(
            "*",
            f"expm1(avg(log1p(forecast)) OVER ({DAILY_WINDOW})) AS usual_forecast",
            f"coalesce(tanh({log_stddev} / {_FULL_SWING}D), 1) AS swing",
        )
        .selectExpr("*", f"{overall_baseline} AS usual_units")
        .selectExpr("*", f"{day_type_baseline} AS usual_units_on_such_days")
        .filter("held_out OR demand IS NOT NULL")
    )


def backtest_demand(
    inventory_df: DataFrame,
    as_of_date: date,
    held_out_days: int = 28,
    outlier_ratio: float = OUTLIER_RATIO,
) -> BacktestResult:
    """Backtest a Poisson regression on the last `held_out_days`, training only on earlier days.

    The model adjusts a pair's weekday or weekend baseline for the day's discount, promotion and
    store forecast. It uses ratios to the baseline, so it is independent of sales volume, and
    effects are damped for low-variance pairs. Stockout days are excluded from training because
    their sales understate demand.
    """
    last_training_day = as_of_date - timedelta(days=held_out_days)
    dataset_df = _build_demand_dataset(
        filter_as_of(inventory_df, as_of_date), last_training_day, outlier_ratio
    )
    log_baseline = safe_log_scale("usual_units")
    effects = [
        "1",
        log_baseline,
        DISCOUNT_SHARE,
        "int(promotion_flag IS TRUE)",
        f"int({IS_WEEKEND})",
    ]
    estimate_columns = ["usual_units_on_such_days", "forecast", "usual_forecast"]
    features = [
        *(f"swing * {effect}" for effect in effects),
        *(_log_ratio_to_baseline(column, outlier_ratio) for column in estimate_columns),
    ]
    output_columns = [*INVENTORY.key, "units_sold", "demand_forecast"]
    label = "coalesce(demand, 0)"
    passthrough_columns = [*output_columns, "stockout_flag"]
    scored_df = predict_held_out(
        dataset_df,
        features,
        label,
        "poisson",
        passthrough_columns,
        "weight",
        offset=log_baseline,
    )
    eval_df = scored_df.filter("NOT stockout_flag").dropna()
    metrics_df = eval_df.selectExpr(
        "count(*) AS cases",
        "avg(abs(prediction - units_sold)) AS mean_absolute_error",
        "avg(abs(demand_forecast - units_sold)) AS stores_mean_absolute_error",
    )
    predictions_df = scored_df.selectExpr(
        *output_columns, "prediction AS predicted_units"
    )
    return BacktestResult(predictions_df, metrics_df.first().asDict())


def smooth_demand(inventory_df: DataFrame, as_of_date: date) -> DataFrame:
    """Forecast each pair's next sales by exponential smoothing, choosing alpha by squared error.

    Each pair's series has at most one value per calendar day and is reduced in date order in the
    JVM.
    """
    series_df = aggregate_by(
        filter_as_of(inventory_df, as_of_date).filter("units_sold IS NOT NULL"),
        STORE_PRODUCT_KEY,
        observations="count(*)",
        sales="sort_array(collect_list(struct(event_date, units_sold))).units_sold",
    )
    alphas_sql = f"array({', '.join(f'{alpha}D' for alpha in SMOOTHING_FACTORS)})"
    fits_sql = f"""transform({alphas_sql}, alpha -> aggregate(
        sales,
        struct(sales[0] AS level, 0D AS error),
        (fit, sold) -> struct(
            fit.level + alpha * (sold - fit.level) AS level,
            fit.error + (sold - fit.level) * (sold - fit.level) AS error)))"""
    is_min_error = f"error -> error <= {EQUAL_ERROR_RATIO}D * array_min(fits.error)"
    return (
        series_df.selectExpr("*", f"{fits_sql} AS fits")
        .selectExpr(
            "*",
            f"array_position(transform(fits.error, {is_min_error}), true) - 1 AS best",
        )
        .selectExpr(
            *STORE_PRODUCT_KEY,
            "observations",
            f"{alphas_sql}[best] AS alpha",
            "fits[best].level AS forecast_units",
            "fits[best].error AS squared_error",
        )
    )
