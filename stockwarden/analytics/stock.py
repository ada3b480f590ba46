"""Inventory time series analytics per store-product pair.

All windows are partitioned by store and product, with at most one curated row per calendar day.
"""

from datetime import date

from pyspark.sql import DataFrame

from stockwarden.operators.rows import aggregate_by
from stockwarden.quality.validation import PASSED
from stockwarden.sources.schemas import INVENTORY, STORE_PRODUCT_KEY

DAILY_WINDOW = "PARTITION BY store_id, product_id ORDER BY event_date"

RECONCILIATION_TOLERANCE = 0.001


def day_range_window(start_offset: int, end_offset: int = 0) -> str:
    """Build a store-product OVER clause bounded by calendar-day offsets from the current row."""
    bounds = [
        f"{abs(offset)} {'PRECEDING' if offset <= 0 else 'FOLLOWING'}"
        for offset in (start_offset, end_offset)
    ]
    return f"OVER ({DAILY_WINDOW} RANGE BETWEEN {' AND '.join(bounds)})"


def previous_day_value(expr: str) -> str:
    """Build SQL for `expr` on the pair's previous calendar day; null if that day has no row."""
    is_adjacent = f"datediff(event_date, lag(event_date) OVER ({DAILY_WINDOW})) = 1"
    return f"if({is_adjacent}, lag({expr}) OVER ({DAILY_WINDOW}), NULL)"


def next_day_value(expr: str) -> str:
    """Build SQL for `expr` on the pair's next calendar day; null if that day has no row."""
    is_adjacent = f"datediff(lead(event_date) OVER ({DAILY_WINDOW}), event_date) = 1"
    return f"if({is_adjacent}, lead({expr}) OVER ({DAILY_WINDOW}), NULL)"


def filter_as_of(inventory: DataFrame, last_day: date) -> DataFrame:
    """Keep rows dated on or before `last_day`; validation does not reject future dates."""
    return inventory.filter(f"event_date <= DATE'{last_day}'")


def get_latest_closing_stock(inventory: DataFrame, last_day: date) -> DataFrame:
    """Return each pair's last known closing stock and date as of `last_day`, regardless of age."""
    return aggregate_by(
        filter_as_of(inventory, last_day).filter("available_stock IS NOT NULL"),
        STORE_PRODUCT_KEY,
        event_date="max(event_date)",
        available_stock="max_by(available_stock, event_date)",
    )


def compute_rolling_velocity(inventory: DataFrame) -> DataFrame:
    """Compute rolling sales over 7 and 28 calendar days, and days of cover, for each row."""
    return inventory.selectExpr(
        *INVENTORY.key,
        f"sum(units_sold) {day_range_window(-6)} AS units_7d",
        f"avg(units_sold) {day_range_window(-27)} AS avg_units_28d",
        f"count(units_sold) {day_range_window(-27)} AS reported_days_28d",
        "try_divide(inventory_on_hand, avg_units_28d) AS coverage_days",
    )


def stockout_episodes(inventory: DataFrame) -> DataFrame:
    """Merge consecutive stockout days into episodes and flag whether stock recovered next day."""
    boundaries = inventory.selectExpr(
        *INVENTORY.key,
        "stockout_flag",
        f"{previous_day_value('stockout_flag')} IS NOT TRUE AS is_first",
        f"{next_day_value('stockout_flag')} AS next_flag",
    ).filter("stockout_flag AND (is_first OR next_flag IS NOT TRUE)")
    # Only start and end rows remain, so an episode starts on its end row or on the preceding row.
    start_date_expr = (
        f"if(is_first, event_date, lag(event_date) OVER ({DAILY_WINDOW})) AS start_date"
    )
    return (
        boundaries.selectExpr("*", start_date_expr)
        .filter("next_flag IS NOT TRUE")
        .selectExpr(
            *STORE_PRODUCT_KEY,
            "start_date",
            "event_date AS end_date",
            "datediff(event_date, start_date) + 1 AS stockout_days",
            "next_flag IS FALSE AS recovered",
        )
    )


def idle_stock(
    inventory: DataFrame, last_day: date, min_days: int = 7, stale_days: int = 14
) -> DataFrame:
    """List pairs that still hold stock and have at least `min_days` in-stock days since any sale.

    Stock, value and date come from the pair's latest row with non-null stock. If that row is more
    than `stale_days` old, `is_stale` is set because the stock may no longer be on hand.
    """
    last_sale = "max(if(units_sold > 0, event_date, NULL)) OVER (PARTITION BY store_id, product_id)"
    is_after_last_sale = "last_sale_date IS NULL OR event_date > last_sale_date"
    reports = filter_as_of(inventory, last_day).selectExpr(
        "*", f"{last_sale} AS last_sale_date"
    )
    return aggregate_by(
        reports.filter("inventory_on_hand IS NOT NULL"),
        [*STORE_PRODUCT_KEY, "last_sale_date"],
        last_report_date="max(event_date)",
        idle_days=f"count_if(units_sold = 0 AND inventory_on_hand > 0 AND ({is_after_last_sale}))",
        inventory_on_hand="max_by(inventory_on_hand, event_date)",
        stock_value="max_by(inventory_on_hand * price, event_date)",
        is_stale=f"datediff(DATE'{last_day}', max(event_date)) > {stale_days}",
    ).filter(f"idle_days >= {min_days} AND inventory_on_hand > 0")


def find_reporting_gaps(reports: DataFrame, last_day: date) -> DataFrame:
    """Find gaps between each pair's curated days and count the quarantined days in each gap.

    `reports` holds all stock reports with only row-level checks applied. Uniqueness is checked
    here, since rows are grouped by key anyway: a day is curated if it has exactly one report and
    that report has no failures.
    """
    keyed_reports = filter_as_of(reports, last_day).dropna(
        subset=list(STORE_PRODUCT_KEY)
    )
    daily_status = aggregate_by(
        keyed_reports, INVENTORY.key, passed=f"count(*) = 1 AND every({PASSED})"
    )
    return (
        daily_status.selectExpr("*", f"row_number() OVER ({DAILY_WINDOW}) AS days_sent")
        .filter("passed")
        .selectExpr(
            *STORE_PRODUCT_KEY,
            f"date_add(lag(event_date) OVER ({DAILY_WINDOW}), 1) AS gap_start",
            "date_sub(event_date, 1) AS gap_end",
            f"datediff(event_date, lag(event_date) OVER ({DAILY_WINDOW})) - 1 AS missing_days",
            f"days_sent - lag(days_sent) OVER ({DAILY_WINDOW}) - 1 AS quarantined_days",
        )
        .filter("missing_days > 0")
    )


def forward_fill_stock(
    inventory: DataFrame, last_day: date, max_days: int = 7
) -> DataFrame:
    """Forward-fill closing stock over unreported days, for at most `max_days`."""
    gap_days = f"datediff(lead(event_date) OVER ({DAILY_WINDOW}), event_date) - 1"
    days_to_cutoff = f"datediff(DATE'{last_day}', event_date)"
    return (
        filter_as_of(inventory, last_day)
        .filter("available_stock IS NOT NULL")
        .selectExpr("*", f"least({max_days}, {gap_days}, {days_to_cutoff}) AS reach")
        .selectExpr("*", "explode(sequence(0, reach)) AS days_carried")
        .selectExpr(
            "date_add(event_date, days_carried) AS stock_date",
            *STORE_PRODUCT_KEY,
            "event_date AS reported_date",
            "available_stock",
            "price",
            "days_carried",
        )
    )


def find_unexplained_stock_changes(
    inventory: DataFrame, current_shipments: DataFrame
) -> DataFrame:
    """List days where stock differs from the previous day's closing stock plus deliveries."""
    deliveries = aggregate_by(
        current_shipments.withColumnRenamed("received_date", "event_date"),
        INVENTORY.key,
        delivered="sum(quantity_received)",
    )
    previous_closing = previous_day_value("inventory_on_hand - units_sold")
    return (
        inventory.selectExpr("*", f"{previous_closing} AS previous_closing")
        .join(deliveries, list(INVENTORY.key), "left")
        .selectExpr(
            *INVENTORY.key,
            "previous_closing",
            "coalesce(delivered, 0) AS received_units",
            "inventory_on_hand",
            "inventory_on_hand - previous_closing - received_units AS unexplained_units",
        )
        .filter(f"abs(unexplained_units) > {RECONCILIATION_TOLERANCE}D")
    )
