"""Named data quality queries.

`data_dir` contains raw feeds. Queries that read no raw rows also accept a lake.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwarden.quality import (
    declared,
    diagnostics,
    history,
    master_data,
    preflight,
    profiles,
    results,
    trials,
)
from stockwarden.quality.curated import CuratedTables
from stockwarden.quality.delivery import Delivery
from stockwarden.quality.monitored import open_monitored_source
from stockwarden.run import AS_OF
from stockwarden.sources.schemas import (
    FACTS,
    INVENTORY,
    MASTERS,
    ORDERS,
    PRODUCT_UPDATES,
    PRODUCTS,
    SHIPMENTS,
    STORES,
)


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct key count and date range of each table in a delivery."""
    return profiles.table_profile(
        Delivery.from_parquet(spark, data_dir).typed, FACTS + MASTERS
    )


def pass_fail_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each fact table that a load would curate and quarantine."""
    counts = results.reason_counts(Delivery.from_parquet(spark, data_dir).checked)
    return results.pass_fail_counts(counts)


def declared_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the results of the declared column rules, including those on the product master."""
    return declared.run_declared_rules(Delivery.from_parquet(spark, data_dir).typed)


def candidate_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the curated rows that stricter rules, such as a future-date check, would reject."""
    return trials.evaluate_candidate_rules(CuratedTables.open(spark, data_dir).rows)


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the raw tables."""
    return preflight.check_foreign_keys(Delivery.from_parquet(spark, data_dir).typed)


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ids in the tables that should have one row per id."""
    return preflight.check_unique_ids(Delivery.from_parquet(spark, data_dir).typed)


def quantity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range reorder, order and shipment quantities."""
    return preflight.check_quantities(Delivery.from_parquet(spark, data_dir).typed)


def inventory_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw inventory column: nulls, unparseable values, distinct values and range."""
    return profiles.column_profile(
        Delivery.from_parquet(spark, data_dir).raw(INVENTORY), INVENTORY
    )


def duplicate_inventory_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate stock report keys, distinguishing resends from conflicting reports."""
    return diagnostics.find_duplicate_keys(
        Delivery.from_parquet(spark, data_dir).typed(INVENTORY)
    )


def master_data_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate store, product and supplier ids with their conflicting columns."""
    return master_data.find_conflicts(CuratedTables.open(spark, data_dir).rows)


def misspelt_inventory_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map quarantined ids with wrong case or whitespace padding to their master ids."""
    delivery = Delivery.from_parquet(spark, data_dir)
    return master_data.find_misspelt_ids(
        delivery.quarantined(INVENTORY), delivery.typed
    )


def product_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to the product master with its old and new value."""
    delivery = Delivery.from_parquet(spark, data_dir)
    return master_data.product_changes(
        delivery.typed(PRODUCTS), delivery.typed(PRODUCT_UPDATES)
    )


def orphan_shipment_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments without a valid order by supplier and cause."""
    delivery = Delivery.from_parquet(spark, data_dir)
    return diagnostics.count_orphan_causes(
        delivery.quarantined(SHIPMENTS), delivery.typed(ORDERS)
    )


def store_feed_health(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the validity, timeliness and freshness of each store's stock feed."""
    delivery = Delivery.from_parquet(spark, data_dir)
    return diagnostics.feed_health(
        delivery.checked(INVENTORY), delivery.curated(STORES), as_of
    )


def approx_frequent_failure_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store and product ids that account for a large share of quarantined stock reports."""
    return diagnostics.frequent_failure_keys(
        open_monitored_source(spark, data_dir).failing_reports()
    )


def quarantine_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of failing stock reports for each rule."""
    return diagnostics.sample_for_review(
        open_monitored_source(spark, data_dir).failing_reports(), seed=seed
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that pass every rule but are far from their product's median."""
    return profiles.price_outliers(CuratedTables.open(spark, data_dir).inventory)


def sales_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each category's daily sales distribution."""
    return profiles.sales_drift(CuratedTables.open(spark, data_dir).inventory)


def approx_inventory_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stock, sales and price percentiles per category, to set validation thresholds."""
    return profiles.category_quantiles(CuratedTables.open(spark, data_dir).inventory)


def rule_status_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rule's result in its table's most recent recorded check."""
    return history.latest_results(open_monitored_source(spark, data_dir).history())


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List alerts for rules that start failing or whose failed row count spikes."""
    return history.detect_alerts(open_monitored_source(spark, data_dir).history())
