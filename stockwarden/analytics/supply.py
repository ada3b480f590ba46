"""Order and shipment analytics: delays, fulfilment, supplier scorecards and stockout attribution.

`orders` always holds current orders, one row per ID; see `CuratedTables.current`.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, last

from stockwarden.functions.parsing import has_status
from stockwarden.operators.rows import aggregate_by
from stockwarden.operators.skew import skew_aware_join
from stockwarden.sources.schemas import INVENTORY, STORE_PRODUCT_KEY

# Stockouts are attributed to an undelivered order for at most this many days from its due date.
OVERDUE_DAYS_WITHOUT_RECEIPT = 30

# Statuses of orders still awaiting delivery, and the lower bound in days of each aging band.
PENDING_STATUSES = ("open", "delayed")
AGING_BANDS = (1, 8, 31, 91)


def _filter_receipts(current_shipments: DataFrame) -> DataFrame:
    return current_shipments.filter(
        "received_date IS NOT NULL AND quantity_received > 0"
    )


def _get_first_receipts(current_shipments: DataFrame) -> DataFrame:
    return aggregate_by(
        _filter_receipts(current_shipments), ["po_id"], arrival="min(received_date)"
    )


def audit_shipment_delays(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Recompute each shipment's delay from its order and compare it with the reported delay."""
    due_dates = orders.select("po_id", "expected_delivery_date")
    return skew_aware_join(shipments, due_dates, ["po_id"]).selectExpr(
        "shipment_id",
        "po_id",
        "supplier_id",
        "received_date",
        "expected_delivery_date",
        "datediff(received_date, expected_delivery_date) AS computed_delay_days",
        "delay_days AS stated_delay_days",
        "computed_delay_days = delay_days AS delay_agrees",
    )


def mismatches(current_shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """List shipments that conflict with their order, which single-table rules cannot detect."""
    id_cols = ("supplier_id", "store_id", "product_id")
    checks = {name: f"{name} <> order_{name}" for name in id_cols} | {
        "shipped_before_order": "shipped_date < order_date",
        "order_cancelled": has_status("cancelled"),
    }
    mismatch_labels = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    aliased_cols = [f"{name} AS order_{name}" for name in id_cols]
    order_details = orders.selectExpr("po_id", "order_date", "status", *aliased_cols)
    return (
        skew_aware_join(current_shipments, order_details, ["po_id"], "inner")
        .selectExpr(
            "shipment_id",
            "po_id",
            "supplier_id",
            "order_supplier_id",
            "quantity_received",
            f"concat_ws(',', {mismatch_labels}) AS mismatches",
        )
        .filter("mismatches <> ''")
    )


def compute_lead_time_stats(
    orders: DataFrame, current_shipments: DataFrame, last_day: date
) -> DataFrame:
    """Compute each supplier's lead time mean and variance (days from order to first receipt)."""
    lead_times = (
        orders.join(_get_first_receipts(current_shipments), "po_id")
        .filter(f"arrival BETWEEN order_date AND DATE'{last_day}'")
        .selectExpr("supplier_id", "datediff(arrival, order_date) AS days")
    )
    return aggregate_by(
        lead_times,
        ["supplier_id"],
        lead_days="avg(days)",
        lead_variance="coalesce(var_samp(days), 0)",
    )


def _with_receipts(orders: DataFrame, current_shipments: DataFrame) -> DataFrame:
    """Add each order's receipt count, received quantity, first receipt date and completion date."""
    # Pre-aggregate so each order's window has one row per day, regardless of its shipment count.
    daily_receipts = aggregate_by(
        _filter_receipts(current_shipments),
        ["po_id", "received_date"],
        receipts="count(*)",
        quantity="sum(quantity_received)",
    )
    cumulative_receipts = orders.join(daily_receipts, "po_id", "left").selectExpr(
        "*", "sum(quantity) OVER (PARTITION BY po_id ORDER BY received_date) AS arrived"
    )
    return aggregate_by(
        cumulative_receipts,
        orders.columns,
        receipt_count="coalesce(sum(receipts), 0)",
        received_qty="coalesce(max(arrived), 0)",
        first_received_date="min(received_date)",
        completed_date="min(received_date) FILTER (WHERE arrived >= order_qty)",
    )


def fulfilment(orders: DataFrame, current_shipments: DataFrame) -> DataFrame:
    """Return each order's received quantity, completion date and fulfilment status."""
    order_details = orders.select(
        "po_id", "supplier_id", "order_qty", "expected_delivery_date"
    )
    return _with_receipts(order_details, current_shipments).selectExpr(
        "*",
        """CASE
            WHEN receipt_count = 0 THEN 'none'
            WHEN received_qty < order_qty THEN 'short'
            WHEN received_qty = order_qty THEN 'complete'
            WHEN received_qty > order_qty THEN 'over'
            ELSE 'unknown'
        END AS fulfilment""",
    )


def build_supplier_scorecard(
    orders: DataFrame, current_shipments: DataFrame, last_day: date
) -> DataFrame:
    """Compute monthly delivery metrics per supplier for orders due by `last_day`."""
    due_orders = (
        orders.filter(f"expected_delivery_date <= DATE'{last_day}'")
        .filter(f"NOT {has_status('cancelled')}")
        .select(
            "po_id", "supplier_id", "order_qty", "order_date", "expected_delivery_date"
        )
        .dropna()
    )
    orders_with_receipts = _with_receipts(due_orders, current_shipments).selectExpr(
        "*", "trunc(expected_delivery_date, 'month') AS due_month"
    )
    # median() keeps one counter per distinct lead time, so state stays small for large suppliers.
    return aggregate_by(
        orders_with_receipts,
        ["supplier_id", "due_month"],
        due_orders="count(*)",
        on_time_in_full_rate="count_if(completed_date <= expected_delivery_date) / count(*)",
        fill_rate="sum(least(received_qty, order_qty)) / sum(order_qty)",
        median_lead_days="median(datediff(first_received_date, order_date))",
    )


def compute_overdue_aging(
    orders: DataFrame, current_shipments: DataFrame, last_day: date
) -> DataFrame:
    """Aggregate overdue pending quantities as of `last_day` by supplier and aging band."""
    pending_orders = orders.filter(has_status(*PENDING_STATUSES)).selectExpr(
        "*", f"datediff(DATE'{last_day}', expected_delivery_date) AS days_overdue"
    )
    receipts = _filter_receipts(current_shipments).filter(
        f"received_date <= DATE'{last_day}'"
    )
    received_totals = aggregate_by(
        receipts, ["po_id"], arrived="sum(quantity_received)"
    )
    bands = ", ".join(
        f"if(days_overdue >= {lower_bound}, {lower_bound}, NULL)"
        for lower_bound in AGING_BANDS
    )
    outstanding = pending_orders.join(received_totals, "po_id", "left").selectExpr(
        "*",
        "order_qty - coalesce(arrived, 0) AS owed",
        f"greatest({bands}) AS overdue_from_days",
    )
    return aggregate_by(
        outstanding.filter("owed > 0 AND days_overdue > 0"),
        ["supplier_id", "overdue_from_days"],
        overdue_orders="count(*)",
        outstanding_qty="sum(owed)",
        longest_overdue_days="max(days_overdue)",
    )


def _build_overdue_intervals(
    orders: DataFrame, current_shipments: DataFrame
) -> DataFrame:
    """Build non-overlapping intervals during which a store-product pair had an overdue order.

    Each `span` starts on its `event_date` and identifies the longest-overdue order at that time.
    """
    cutoff_date = f"date_add(expected_delivery_date, {OVERDUE_DAYS_WITHOUT_RECEIPT})"
    overdue = (
        orders.filter(f"NOT {has_status('cancelled')}")
        .join(_get_first_receipts(current_shipments), "po_id", "left")
        .selectExpr(
            "*",
            "expected_delivery_date AS due",
            f"coalesce(arrival, {cutoff_date}) AS ended",
        )
        .filter("due < ended")
    )
    # Deduplicate orders with the same due and end dates, as stockouts are only attributed to the
    # first. This bounds the window size by the date range rather than by the pair's order count.
    intervals = aggregate_by(
        overdue,
        [*STORE_PRODUCT_KEY, "due", "ended"],
        span="min(struct(po_id, supplier_id, ended))",
    )
    priority_window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("due", "span")
    previous_end = F.max("ended").over(
        priority_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = intervals.withColumn("event_date", greatest("due", previous_end))
    return trimmed.filter("event_date < ended").select(*INVENTORY.key, "span")


def attribute_stockouts_to_suppliers(
    inventory: DataFrame, orders: DataFrame, current_shipments: DataFrame
) -> DataFrame:
    """Count stockout days per supplier, using each store-product pair's longest-overdue order.

    Stockouts without an overdue order are grouped under a null supplier. To avoid a range join,
    stockout days are unioned with the overdue intervals and the latest interval is forward-filled.
    """
    stockouts = inventory.filter("stockout_flag").select(*INVENTORY.key)
    intervals = _build_overdue_intervals(orders, current_shipments)
    as_of_window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("event_date")
    attributed_days = (
        stockouts.unionByName(intervals, allowMissingColumns=True)
        .withColumn("latest", last("span", ignorenulls=True).over(as_of_window))
        .filter("span IS NULL")
        .selectExpr(
            "product_id", "if(event_date < latest.ended, latest, NULL) AS culprit"
        )
    )
    per_order = aggregate_by(
        attributed_days.select("product_id", "culprit.*"),
        ["supplier_id", "product_id", "po_id"],
        days="count(*)",
    )
    return aggregate_by(
        per_order,
        ["supplier_id"],
        stockout_days="sum(days)",
        late_orders="count(po_id)",
        products_affected="count(DISTINCT product_id)",
    )
