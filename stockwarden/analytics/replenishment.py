"""Replenishment analytics: order requirements, inter-store transfers and audits of past orders.

`terms` has one row per product, as returned by `reorder_terms`; `orders` holds current orders.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, desc, expr, last, when

from stockwarden.analytics.stock import get_latest_closing_stock
from stockwarden.analytics.supply import PENDING_STATUSES
from stockwarden.functions.parsing import has_status
from stockwarden.operators.rows import aggregate_by
from stockwarden.operators.skew import skew_aware_join
from stockwarden.sources.schemas import STORE_PRODUCT_KEY
from stockwarden.sources.scratch import materialize

# Safety stock z-score for a 95% cycle service level.
SAFETY_FACTOR = 1.645


def compute_net_requirements(
    inventory: DataFrame, orders: DataFrame, terms: DataFrame, last_day: date
) -> DataFrame:
    """List store-product pairs whose latest stock plus pending orders is at most reorder level."""
    pending_orders = orders.filter(has_status(*PENDING_STATUSES))
    on_order = aggregate_by(pending_orders, STORE_PRODUCT_KEY, pending="sum(order_qty)")
    return (
        get_latest_closing_stock(inventory, last_day)
        .join(on_order, list(STORE_PRODUCT_KEY), "left")
        .join(terms, "product_id")
        .selectExpr(
            *STORE_PRODUCT_KEY,
            "event_date",
            "available_stock",
            "coalesce(pending, 0) AS on_order",
            "reorder_level",
            "reorder_quantity",
            "reorder_level - (available_stock + on_order) AS shortfall",
        )
        .filter("shortfall >= 0")
    )


def review_reorder_levels(
    inventory: DataFrame,
    terms: DataFrame,
    lead_times: DataFrame,
    last_day: date,
    demand_days: int,
    min_days_in_stock: int,
) -> DataFrame:
    """Compare the product master's reorder level with one derived from each store's sales.

    Returns one row per store-product pair that reported in the last `demand_days`. The suggested
    level is mean demand over the supplier's actual lead time, plus safety stock for demand and
    lead time variability. It is null, with a `no_suggestion_reason`, if the pair was in stock on
    fewer than `min_days_in_stock` of those days, or its supplier is unknown or has never delivered.
    """
    is_recent = (
        f"datediff(DATE'{last_day}', event_date) BETWEEN 0 AND {demand_days - 1}"
    )
    in_stock_sales = "if(NOT stockout_flag, units_sold, NULL)"
    demand = aggregate_by(
        inventory.filter(is_recent),
        STORE_PRODUCT_KEY,
        days_in_stock=f"count({in_stock_sales})",
        daily_demand=f"avg({in_stock_sales})",
        demand_variance=f"coalesce(var_samp({in_stock_sales}), 0)",
    )
    terms_with_lead_times = skew_aware_join(terms, lead_times, ["supplier_id"])
    reason = f"""CASE WHEN days_in_stock < {min_days_in_stock} THEN 'too_few_days_in_stock'
        WHEN lead_days IS NULL THEN 'no_known_lead_time' END AS no_suggestion_reason"""
    variance = "lead_days * demand_variance + pow(daily_demand, 2) * lead_variance"
    safety_stock = f"{SAFETY_FACTOR}D * sqrt({variance})"
    enriched_demand = demand.join(
        terms_with_lead_times, "product_id", "left"
    ).selectExpr("*", reason)
    return enriched_demand.selectExpr(
        *STORE_PRODUCT_KEY,
        "supplier_id",
        "daily_demand",
        "lead_days",
        f"if(no_suggestion_reason IS NULL, {safety_stock}, NULL) AS safety_stock",
        "daily_demand * lead_days + safety_stock AS suggested_level",
        "reorder_level",
        "suggested_level - reorder_level AS level_gap",
        "no_suggestion_reason",
    )


def stock_at_order_time(
    inventory: DataFrame, orders: DataFrame, terms: DataFrame
) -> DataFrame:
    """Join each order to the latest stock on or before its date and flag whether it was needed.

    The as-of join unions order dates with stock reports and forward-fills. This avoids a range
    join and limits each store-product window to at most two rows per calendar day.
    """
    join_keys = [*STORE_PRODUCT_KEY, "order_date"]
    orders = materialize(orders.select("po_id", *join_keys))
    reports = inventory.filter("inventory_on_hand IS NOT NULL").selectExpr(
        *STORE_PRODUCT_KEY, "event_date AS stock_date", "inventory_on_hand"
    )
    order_dates = orders.select(*join_keys).dropna().distinct()
    as_of_window = (
        Window.partitionBy(*STORE_PRODUCT_KEY)
        .orderBy(coalesce("stock_date", "order_date"), asc_nulls_first("order_date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    fill_cols = ("stock_date", "inventory_on_hand")
    stock_as_of = (
        reports.unionByName(order_dates, allowMissingColumns=True)
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(as_of_window)
                for name in fill_cols
            }
        )
        .filter("order_date IS NOT NULL")
    )
    orders_with_stock = skew_aware_join(orders, stock_as_of, join_keys)
    return skew_aware_join(
        orders_with_stock, terms, ["product_id"], probe=orders
    ).selectExpr(
        *orders.columns,
        *fill_cols,
        "reorder_level",
        "inventory_on_hand <= reorder_level AS was_needed",
    )


def plan_stock_transfers(
    inventory: DataFrame, terms: DataFrame, last_day: date
) -> DataFrame:
    """Allocate each product's surpluses over its reorder level to shortfalls, largest first.

    Surpluses and shortfalls each get a running total. Every interval between adjacent totals, taken
    from either side, is one transfer, which avoids a cross join of source and destination stores.
    Each product's window has one row per store.
    """
    positions = (
        get_latest_closing_stock(inventory, last_day)
        .join(terms.filter("reorder_level > 0"), "product_id")
        .selectExpr(
            *STORE_PRODUCT_KEY,
            "available_stock > reorder_level AS gives",
            "floor(abs(available_stock - reorder_level)) AS amount",
        )
        .filter("amount > 0")
    )
    allocation_window = Window.partitionBy("product_id").orderBy(
        desc("amount"), "store_id"
    )
    running_surplus = F.sum(expr("if(gives, amount, 0)")).over(allocation_window)
    running_shortfall = F.sum(expr("if(gives, 0, amount)")).over(allocation_window)
    boundaries = positions.withColumn(
        "ends_at", when(col("gives"), running_surplus).otherwise(running_shortfall)
    )

    reverse_window = "OVER (PARTITION BY product_id ORDER BY ends_at DESC, gives)"
    transfers = boundaries.selectExpr(
        "product_id",
        f"last(if(gives, store_id, NULL), true) {reverse_window} AS from_store_id",
        f"last(if(gives, NULL, store_id), true) {reverse_window} AS to_store_id",
        f"ends_at - lead(ends_at, 1, 0) {reverse_window} AS units",
    )
    return transfers.dropna().filter("units > 0")
