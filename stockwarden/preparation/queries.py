"""Named queries for each step of preparing source tables from the feeds in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from stockwarden.preparation import dimensions, exports, orders
from stockwarden.quality.delivery import Delivery
from stockwarden.sources.feeds import read_export_lines
from stockwarden.sources.masters import reorder_terms
from stockwarden.sources.schemas import INVENTORY, PRODUCTS, SUPPLIERS


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each export file's header and identify files that cannot be loaded."""
    lines = read_export_lines(spark, data_dir)
    layouts = exports.read_layouts(lines)
    return exports.check_files(exports.parse_lines(lines, layouts), layouts)


def normalize_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse POS exports with different layouts into typed inventory rows."""
    lines = read_export_lines(spark, data_dir)
    return exports.normalize(exports.parse_lines(lines, exports.read_layouts(lines)))


def derive_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store master from the POS exports."""
    return dimensions.derive_stores(normalize_inventory(spark, data_dir))


def derive_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product master, with reorder levels and quantities, from the POS exports."""
    return dimensions.derive_products(normalize_inventory(spark, data_dir))


def replenishment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a numbered purchase order for each low-stock day in the inventory feed."""
    delivery = Delivery.from_parquet(spark, data_dir)
    terms = reorder_terms(delivery.typed(PRODUCTS))
    return orders.generate_purchase_orders(
        delivery.typed(INVENTORY), terms, delivery.typed(SUPPLIERS)
    )
