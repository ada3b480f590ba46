"""Named queries for the reporting views and dashboards.

`data_dir` holds raw feeds to validate. Except for the quality dashboard, it may also be a lake.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwarden.actions import run_concurrently
from stockwarden.quality.curated import CuratedTables
from stockwarden.quality.delivery import Delivery
from stockwarden.quality.monitored import open_monitored_source
from stockwarden.quality.results import reason_counts
from stockwarden.reports import dashboards
from stockwarden.reports.views import view
from stockwarden.run import AS_OF, FIRST_RUN
from stockwarden.sources.files import child
from stockwarden.sources.schemas import INVENTORY, PRODUCTS, SHIPMENTS, SUPPLIERS, Table
from stockwarden.sources.scratch import materialize, new_folder, temporary_folder


def inventory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock, sales and stock value per store, product and day."""
    return view(
        "inventory_health", inventory=CuratedTables.open(spark, data_dir).inventory
    )


def stockout_rate_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of inventory rows with a stockout, per store."""
    return view(
        "stockout_rate_by_store",
        inventory=CuratedTables.open(spark, data_dir).inventory,
    )


def stockout_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of inventory rows with a stockout, per category."""
    return view(
        "stockout_rate_by_category",
        inventory=CuratedTables.open(spark, data_dir).inventory,
    )


def products_below_reorder_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every store, product and day with stock at or below the reorder level."""
    tables = CuratedTables.open(spark, data_dir)
    inputs = {"inventory": tables.inventory, "products": tables.rows(PRODUCTS)}
    return view("products_below_reorder_threshold", **inputs)


def replenishment_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 inventory rows furthest below their reorder level."""
    tables = CuratedTables.open(spark, data_dir)
    return dashboards.replenishment_priority(tables.inventory, tables.rows(PRODUCTS))


def sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales velocity of each product."""
    return view(
        "sales_velocity", inventory=CuratedTables.open(spark, data_dir).inventory
    )


def inventory_coverage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate days of coverage at peak stock, per store and product."""
    return view(
        "inventory_coverage_days",
        inventory=CuratedTables.open(spark, data_dir).inventory,
    )


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue at risk from stockouts, per store and product."""
    return view(
        "revenue_at_risk", inventory=CuratedTables.open(spark, data_dir).inventory
    )


def supplier_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate and duration of shipment delays per supplier."""
    tables = CuratedTables.open(spark, data_dir)
    inputs = {"shipments": tables.rows(SHIPMENTS), "suppliers": tables.rows(SUPPLIERS)}
    return view("supplier_delay_rate", **inputs)


def latest_dq_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest recorded data quality check for each table."""
    return view(
        "latest_dq_status",
        rule_results=open_monitored_source(spark, data_dir).history(),
    )


def quality_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's quality score for every recorded check."""
    return view(
        "quality_score_trend",
        rule_results=open_monitored_source(spark, data_dir).history(),
    )


def failed_rules_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivery's failed rules and their failing rows by table and severity."""
    return view(
        "failed_rules_by_severity",
        rule_results=open_monitored_source(spark, data_dir).rule_results(),
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quarantined rows of all fact tables by combination of failure reasons."""
    return view(
        "quarantine_summary",
        reason_counts=open_monitored_source(spark, data_dir).reason_counts(),
    )


def dataset_freshness_status(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report whether the latest curated inventory row is at most two days old."""
    inventory = CuratedTables.open(spark, data_dir).inventory
    return view("dataset_freshness_status", as_of, inventory=inventory)


def row_count_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose curated inventory row count is far from the daily average."""
    return view(
        "row_count_anomaly", inventory=CuratedTables.open(spark, data_dir).inventory
    )


def row_level_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation pass rate of inventory rows."""
    outcomes = open_monitored_source(spark, data_dir).report_outcomes()
    return view("row_level_quality_summary", inventory_outcomes=outcomes)


def inventory_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inventory dashboard's datasets and return its headline metrics."""
    tables = CuratedTables.open(spark, data_dir)
    columns_by_table = {
        INVENTORY: [*INVENTORY.key, "category", "inventory_on_hand", "stockout_flag"],
        SHIPMENTS: ["supplier_id", "delay_days"],
    }
    with temporary_folder(spark, "curated") as temp_dir:

        def load_materialized(table: Table) -> DataFrame:
            df = tables.rows(table).select(columns_by_table[table])
            return (
                df if tables.is_stored else materialize(df, child(temp_dir, table.name))
            )

        inventory, shipments = run_concurrently(
            spark, [partial(load_materialized, t) for t in columns_by_table]
        )
        return dashboards.refresh_inventory_dashboard(
            inventory,
            shipments,
            tables.rows(PRODUCTS),
            tables.rows(SUPPLIERS),
            new_folder(spark, "inventory-dashboard"),
        )


def quality_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality dashboard's datasets and return its headline metrics."""
    counts = reason_counts(Delivery.from_parquet(spark, data_dir).checked)
    folder = new_folder(spark, "quality-dashboard")
    return dashboards.refresh_quality_dashboard(counts, FIRST_RUN, folder)
