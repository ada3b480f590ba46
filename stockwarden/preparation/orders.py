"""Generate a purchase order for each day a store had low stock of a product."""

from pyspark.sql import DataFrame

from stockwarden.functions.parsing import is_blank
from stockwarden.operators.ordered import with_row_number
from stockwarden.operators.sized import aggregate_high_cardinality, num_partitions_for
from stockwarden.operators.skew import skew_aware_join
from stockwarden.sources.masters import supplier_terms
from stockwarden.sources.schemas import INVENTORY
from stockwarden.sources.scratch import materialize

ORDER_ID_FORMAT = "PO%08d"

# The default applies when a supplier's lead time is missing or outside the plausible range.
DEFAULT_LEAD_DAYS = 5
MAX_LEAD_DAYS = 999


def generate_purchase_orders(
    inventory: DataFrame, terms: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Generate one order per day, store and product with stock at or below the reorder level.

    `terms` holds each product's supplier, reorder level and reorder quantity. Orders are
    numbered consecutively by day, store and product.
    """
    valid_rows = inventory.filter(
        f"event_date IS NOT NULL AND NOT {is_blank('store_id')} AND NOT {is_blank('product_id')}"
    )
    spark = inventory.sparkSession
    po_columns = [*INVENTORY.key, "supplier_id", "reorder_quantity"]
    # Materialize the terms so that their actual size determines whether they are broadcast.
    terms = materialize(
        terms.select("product_id", "supplier_id", "reorder_level", "reorder_quantity")
    )
    num_partitions = num_partitions_for(spark, inventory.count())
    joined = skew_aware_join(
        valid_rows,
        terms,
        ["product_id"],
        "inner",
        probe=inventory,
        tasks=num_partitions,
    )
    low_stock = materialize(
        joined.filter("inventory_on_hand <= reorder_level").select(*po_columns)
    )
    num_partitions = num_partitions_for(spark, low_stock.count())
    deduplicated = aggregate_high_cardinality(
        low_stock, po_columns, num_partitions, reports="count(*)"
    ).drop("reports")
    lead_times = supplier_terms(suppliers).filter(
        f"lead_time_days BETWEEN 0 AND {MAX_LEAD_DAYS}"
    )
    lead_days_sql = f"coalesce(int(floor(lead_time_days)), {DEFAULT_LEAD_DAYS})"
    numbered = with_row_number(deduplicated, INVENTORY.key, "order_no", num_partitions)
    return skew_aware_join(numbered, lead_times, ["supplier_id"]).selectExpr(
        f"format_string('{ORDER_ID_FORMAT}', order_no) AS po_id",
        "product_id",
        "supplier_id",
        "store_id",
        "double(reorder_quantity) AS order_qty",
        "event_date AS order_date",
        f"date_add(event_date, {lead_days_sql}) AS expected_delivery_date",
    )
