"""Store and product dimension tables derived from normalised stock rows."""

from pyspark.sql import DataFrame

from stockwarden.operators.ordered import exact_median
from stockwarden.operators.rows import aggregate_by
from stockwarden.sources.scratch import materialize

# Replenishment policy: reorder when stock falls to one week of average sales, and order two
# weeks of supply.
REORDER_LEVEL_DAYS = 7
REORDER_QUANTITY_DAYS = 14
MIN_REORDER_LEVEL = 10
MIN_QUANTITY_ABOVE_LEVEL = 5


def derive_stores(stock_rows: DataFrame) -> DataFrame:
    """Return one row per store with its most frequent region, breaking ties alphabetically."""
    region_counts = aggregate_by(
        stock_rows, ["store_id", "region"], reports="count(region)"
    )
    return aggregate_by(
        region_counts,
        ["store_id"],
        store_name="'Store ' || store_id",
        region="min_by(region, struct(-reports, region))",
        region_rows="max(reports)",
    )


def derive_products(stock_rows: DataFrame) -> DataFrame:
    """Return one row per product with its latest category, median price and reorder parameters."""
    # Pre-aggregate by price so the median and the other metrics share a single scan of the input.
    dated_category = (
        "if(category IS NULL, NULL, struct(event_date, file_id, line_no, category))"
    )
    price_stats = materialize(
        aggregate_by(
            stock_rows,
            ["product_id", "price"],
            reports="count(*)",
            sold="sum(units_sold)",
            sales_reports="count(units_sold)",
            latest=f"max({dated_category})",
        )
    )
    sales = aggregate_by(
        price_stats,
        ["product_id"],
        category="max(latest).category",
        avg_units_sold="coalesce(try_divide(sum(sold), sum(sales_reports)), 0)",
    )
    median_prices = exact_median(
        price_stats, ["product_id"], "price", "median_price", weight="reports"
    )
    reorder_level = (
        f"greatest(ceil(avg_units_sold * {REORDER_LEVEL_DAYS}), {MIN_REORDER_LEVEL})"
    )
    reorder_quantity = (
        f"ceil(greatest(avg_units_sold * {REORDER_QUANTITY_DAYS},"
        f" double(reorder_level) + {MIN_QUANTITY_ABOVE_LEVEL}))"
    )
    return sales.join(median_prices, "product_id", "left").selectExpr(
        "product_id",
        "'Product ' || product_id AS product_name",
        "coalesce(category, 'Unknown') AS category",
        "coalesce(rint(median_price * 100) / 100, 0) AS unit_price",
        "avg_units_sold",
        f"{reorder_level} AS reorder_level",
        f"{reorder_quantity} AS reorder_quantity",
    )
