"""Dry-run candidate rules on curated rows to measure how many they would quarantine."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stockwarden.functions.days import LANDING_LAG
from stockwarden.functions.parsing import has_status
from stockwarden.operators.rows import union_all
from stockwarden.quality.rules import HIGH, MEDIUM, RowRule
from stockwarden.sources.schemas import (
    INVENTORY,
    ORDERS,
    SHIPMENTS,
    Table,
    TableProvider,
)

# Valid order statuses.
_ORDER_STATUSES = ("open", "received", "delayed", "cancelled")

# Known data quality issues that the enforced rules do not catch.
CANDIDATE_RULES = {
    INVENTORY: (
        RowRule("event_date_not_after_landing", HIGH, f"{LANDING_LAG} < 0"),
        RowRule("inventory_on_hand_not_null", HIGH, "inventory_on_hand IS NULL"),
        RowRule("units_sold_not_null", HIGH, "units_sold IS NULL"),
        RowRule("price_not_null", HIGH, "price IS NULL"),
        RowRule("units_sold_within_stock", MEDIUM, "units_sold > inventory_on_hand"),
        RowRule("units_ordered_non_negative", MEDIUM, "units_ordered < 0"),
        RowRule("discount_is_percentage", MEDIUM, "discount NOT BETWEEN 0 AND 100"),
    ),
    ORDERS: (
        RowRule("order_date_not_null", HIGH, "order_date IS NULL"),
        RowRule("order_qty_not_null", HIGH, "order_qty IS NULL"),
        RowRule("status_is_known", MEDIUM, f"NOT {has_status(*_ORDER_STATUSES)}"),
    ),
    SHIPMENTS: (
        RowRule(
            "receipt_is_dated", HIGH, "quantity_received > 0 AND received_date IS NULL"
        ),
        RowRule("quantity_received_not_null", MEDIUM, "quantity_received IS NULL"),
    ),
}


def evaluate_candidate_rules(
    get_curated: TableProvider,
    candidates: Mapping[Table, Sequence[RowRule]] = CANDIDATE_RULES,
) -> DataFrame:
    """Count rows failing each candidate, and those failing only that one, in one pass per table."""
    counts = union_all(
        _count(get_curated(table), table, rules) for table, rules in candidates.items()
    )
    return counts.selectExpr(
        "*", "try_divide(failing_rows, checked_rows) AS failing_share"
    )


def _count(df: DataFrame, table: Table, rules: Sequence[RowRule]) -> DataFrame:
    failure_count_sql = " + ".join(f"if({rule.fails_if}, 1, 0)" for rule in rules)
    results_sql = ", ".join(
        f"struct('{rule.name}' AS rule_name, '{rule.severity}' AS severity,"
        f" count(*) AS checked_rows, count_if({rule.fails_if}) AS failing_rows,"
        f" count_if(({rule.fails_if}) AND rules_failed = 1) AS only_reason_rows)"
        for rule in rules
    )
    return (
        df.selectExpr("*", f"{failure_count_sql} AS rules_failed")
        .selectExpr(f"array({results_sql}) AS results")
        .selectExpr(f"'{table.name}' AS table_name", "inline(results)")
    )
