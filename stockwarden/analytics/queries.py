"""Named queries over curated data. `data_dir` is a lake, or raw feeds that are validated first."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwarden.analytics import replenishment, sales, stock, supply
from stockwarden.quality.curated import CuratedTables
from stockwarden.quality.delivery import Delivery
from stockwarden.quality.validation import check_without_uniqueness
from stockwarden.run import LAST_DAY
from stockwarden.sources.schemas import INVENTORY, ORDERS, SHIPMENTS
from stockwarden.sources.scratch import new_folder
from stockwarden.sources.stored import StoredTable


def rolling_sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling sales and days of cover per store, product and day."""
    return stock.compute_rolling_velocity(CuratedTables.open(spark, data_dir).inventory)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive stockout days into episodes."""
    return stock.stockout_episodes(CuratedTables.open(spark, data_dir).inventory)


def idle_stock(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Find non-moving stock and its value."""
    return stock.idle_stock(CuratedTables.open(spark, data_dir).inventory, last_day)


def reporting_gaps(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Find date gaps in the raw feed, distinguishing quarantined days from unreported days."""
    delivery = Delivery.from_parquet(spark, data_dir)
    reports = check_without_uniqueness(
        delivery.typed(INVENTORY), INVENTORY, delivery.curated
    )
    return stock.find_reporting_gaps(reports, last_day)


def fill_missing_stock_days(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Forward-fill the last known closing stock for up to a week."""
    return stock.forward_fill_stock(
        CuratedTables.open(spark, data_dir).inventory, last_day
    )


def stock_flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock changes that sales and deliveries do not explain, such as shrinkage."""
    tables = CuratedTables.open(spark, data_dir)
    return stock.find_unexplained_stock_changes(
        tables.inventory, tables.current(SHIPMENTS)
    )


def monthly_inventory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, stock turn and stockouts by month, region and category."""
    return sales.build_monthly_rollup(CuratedTables.open(spark, data_dir).inventory)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes."""
    return sales.assign_abc_classes(CuratedTables.open(spark, data_dir).inventory)


def approx_monthly_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct assortment and stockout counts from persisted monthly HLL sketches."""
    sketch_table = StoredTable(
        spark, new_folder(spark, "assortment"), sales.SKETCH_COLUMNS
    )
    sketch_table.overwrite(
        sales.build_assortment_sketches(CuratedTables.open(spark, data_dir).inventory)
    )
    return sales.assortment(sketch_table.read())


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare store forecasts with actual sales by category, month and promotion."""
    return sales.compute_forecast_accuracy(
        CuratedTables.open(spark, data_dir).inventory
    )


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sales uplift from discounts per category."""
    return sales.discount_response(CuratedTables.open(spark, data_dir).inventory)


def shipment_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shipment's reported delay with the delay computed from its order's due date."""
    tables = CuratedTables.open(spark, data_dir)
    return supply.audit_shipment_delays(tables.rows(SHIPMENTS), tables.current(ORDERS))


def shipment_order_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List valid shipments that conflict with their order's IDs, date or cancellation status."""
    tables = CuratedTables.open(spark, data_dir)
    return supply.mismatches(tables.current(SHIPMENTS), tables.current(ORDERS))


def overdue_order_aging(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Aggregate outstanding quantities on overdue pending orders by supplier and aging band."""
    tables = CuratedTables.open(spark, data_dir)
    return supply.compute_overdue_aging(
        tables.current(ORDERS), tables.current(SHIPMENTS), last_day
    )


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the received quantity and completion date of each purchase order."""
    tables = CuratedTables.open(spark, data_dir)
    return supply.fulfilment(tables.current(ORDERS), tables.current(SHIPMENTS))


def supplier_scorecard(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Compute monthly on-time in-full (OTIF) rate, fill rate and lead time per supplier."""
    tables = CuratedTables.open(spark, data_dir)
    return supply.build_supplier_scorecard(
        tables.current(ORDERS), tables.current(SHIPMENTS), last_day
    )


def stockouts_from_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute stockout days to the supplier whose order was overdue at the time."""
    tables = CuratedTables.open(spark, data_dir)
    return supply.attribute_stockouts_to_suppliers(
        tables.inventory, tables.current(ORDERS), tables.current(SHIPMENTS)
    )


def net_replenishment_need(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Compute each store's net replenishment requirements from its stock and pending orders."""
    tables = CuratedTables.open(spark, data_dir)
    inventory = tables.inventory
    terms = tables.reorder_terms
    return replenishment.compute_net_requirements(
        inventory, tables.current(ORDERS), terms, last_day
    )


def reorder_level_review(
    spark: SparkSession,
    data_dir: str,
    last_day: date = LAST_DAY,
    demand_days: int = 91,
    min_days_in_stock: int = 14,
) -> DataFrame:
    """Suggest reorder levels from each store's recent sales and actual supplier lead times."""
    tables = CuratedTables.open(spark, data_dir)
    lead_times = supply.compute_lead_time_stats(
        tables.current(ORDERS), tables.current(SHIPMENTS), last_day
    )
    return replenishment.review_reorder_levels(
        tables.inventory,
        tables.reorder_terms,
        lead_times,
        last_day,
        demand_days,
        min_days_in_stock,
    )


def stock_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each purchase order against the last known stock as of its order date."""
    tables = CuratedTables.open(spark, data_dir)
    inventory = tables.inventory
    terms = tables.reorder_terms
    return replenishment.stock_at_order_time(inventory, tables.current(ORDERS), terms)


def stock_transfer_plan(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Propose transfers from stores above a product's reorder level to stores below it."""
    tables = CuratedTables.open(spark, data_dir)
    inventory = tables.inventory
    terms = tables.reorder_terms
    return replenishment.plan_stock_transfers(inventory, terms, last_day)
