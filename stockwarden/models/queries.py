"""Named model queries over curated data. `data_dir` is a data lake or raw feeds to validate."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwarden.models import (
    anomalies,
    demand,
    lost_sales,
    risk,
    segments,
    suggestions,
)
from stockwarden.models.regression import BacktestResult
from stockwarden.quality.curated import CuratedTables
from stockwarden.run import LAST_DAY
from stockwarden.sources.schemas import FACTS, MASTERS, ORDERS, SHIPMENTS, SUPPLIERS

log = logging.getLogger(__name__)


def _report_backtest(model_name: str, backtest: BacktestResult) -> DataFrame:
    log.info("Held-out quality of the %s model: %s", model_name, backtest.quality)
    return backtest.predictions


def smoothed_demand(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Forecast next-day sales per store and product using exponential smoothing."""
    return demand.smooth_demand(CuratedTables.open(spark, data_dir).inventory, last_day)


def lost_sales_estimate(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Estimate lost sales on stockout days."""
    return lost_sales.estimate_lost_sales(
        CuratedTables.open(spark, data_dir).inventory, last_day
    )


def demand_forecast_model(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Train a daily demand model and forecast the four-week holdout ending on `last_day`."""
    inventory = CuratedTables.open(spark, data_dir).inventory
    return _report_backtest("demand", demand.backtest_demand(inventory, last_day))


def stockout_risk_model(
    spark: SparkSession,
    data_dir: str,
    held_out_from: date = date(2024, 6, 1),
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Predict the probability that an in-stock product has a stockout within a week."""
    inventory = CuratedTables.open(spark, data_dir).inventory
    backtest = risk.backtest_stockout_risk(inventory, held_out_from, last_day)
    return _report_backtest("stockout risk", backtest)


def late_delivery_model(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2024, 5, 1)
) -> DataFrame:
    """Predict the probability of late delivery from features known at order time."""
    tables = CuratedTables.open(spark, data_dir)
    backtest = risk.backtest_late_delivery(
        tables.current(ORDERS),
        tables.rows(SHIPMENTS),
        tables.rows(SUPPLIERS),
        held_out_from,
    )
    return _report_backtest("late delivery", backtest)


def product_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products by demand pattern."""
    return segments.segment_products_by_demand(
        CuratedTables.open(spark, data_dir).inventory
    )


def inventory_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each curated inventory record."""
    return anomalies.score_anomalies(CuratedTables.open(spark, data_dir).inventory)


def suggest_quality_rules(
    spark: SparkSession, data_dir: str, **thresholds: float
) -> DataFrame:
    """Suggest data quality rules by profiling all six curated tables."""
    table_provider = CuratedTables.open(spark, data_dir).rows
    return suggestions.suggest_rules(
        table_provider, FACTS + MASTERS, suggestions.SuggestionThresholds(**thresholds)
    )
