"""Table-level checks run before a load: key uniqueness, referential integrity, and quantities.

Each check takes a provider of typed tables and returns one result row per constraint, even for
empty tables. Rows are pre-aggregated by key before any shuffle, so hot keys are cheap.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stockwarden.operators.rows import aggregate_by, union_all
from stockwarden.quality.declared import ColumnRule
from stockwarden.quality.results import status
from stockwarden.sources.schemas import (
    INVENTORY,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    STORES,
    SUPPLIERS,
    Table,
    TableProvider,
)


class IntegrityError(ValueError):
    """Raised when tables fail a required check."""


@dataclass(frozen=True)
class ForeignKey:
    """Every value of `column` in `child` must be in `parent`; if `required`, none may be null."""

    child: Table
    column: str
    parent: Table
    required: bool = False


FOREIGN_KEYS = (
    ForeignKey(STORES, "store_id", INVENTORY),
    ForeignKey(PRODUCTS, "product_id", INVENTORY),
    ForeignKey(PRODUCTS, "supplier_id", SUPPLIERS),
    ForeignKey(ORDERS, "store_id", STORES, required=True),
    ForeignKey(ORDERS, "product_id", PRODUCTS, required=True),
    ForeignKey(ORDERS, "supplier_id", SUPPLIERS, required=True),
    ForeignKey(SHIPMENTS, "po_id", ORDERS, required=True),
)

TABLES_WITH_UNIQUE_IDS = (STORES, PRODUCTS, SUPPLIERS, ORDERS, SHIPMENTS)

QUANTITY_RULES = (
    (PRODUCTS, ColumnRule("non_negative", "reorder_level")),
    (PRODUCTS, ColumnRule("positive", "reorder_quantity")),
    (ORDERS, ColumnRule("positive", "order_qty")),
    (SHIPMENTS, ColumnRule("non_negative", "quantity_received")),
)


def require_passed(*checks: DataFrame) -> None:
    """Raise an `IntegrityError` listing the failed check results, if there are any."""
    json_sql = "to_json(struct(*)) AS breach"
    failed_df = union_all(
        check.filter("status = 'FAIL'").selectExpr(json_sql) for check in checks
    )
    if violations := [violation for (violation,) in failed_df.collect()]:
        raise IntegrityError("\n".join(["The tables fail these checks:", *violations]))


def check_foreign_keys(
    get_typed: TableProvider, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count missing parent keys, orphan rows and null-key rows for each foreign key."""
    return union_all(
        _check_foreign_key(get_typed, foreign_key) for foreign_key in foreign_keys
    )


def _check_foreign_key(get_typed: TableProvider, foreign_key: ForeignKey) -> DataFrame:
    key_sql = f"{foreign_key.column} AS value"
    child_keys = get_typed(foreign_key.child).selectExpr(key_sql, "true AS is_child")
    parent_keys = get_typed(foreign_key.parent).selectExpr(key_sql, "false AS is_child")
    key_stats = aggregate_by(
        child_keys.unionByName(parent_keys),
        ["value"],
        child_rows="count_if(is_child)",
        is_missing="value IS NOT NULL AND every(is_child)",
    )
    counts = key_stats.selectExpr(
        f"'{foreign_key.child.name}' AS child_table",
        f"'{foreign_key.column}' AS key_column",
        f"'{foreign_key.parent.name}' AS parent_table",
        "count_if(is_missing) AS missing_keys",
        "coalesce(sum(child_rows) FILTER (WHERE is_missing), 0) AS orphan_rows",
        "coalesce(sum(child_rows) FILTER (WHERE value IS NULL), 0) AS null_rows",
    )
    violations_sql = (
        "missing_keys + null_rows" if foreign_key.required else "missing_keys"
    )
    return counts.selectExpr("*", status(f"{violations_sql} > 0"))


def check_unique_ids(
    get_typed: TableProvider, tables: Sequence[Table] = TABLES_WITH_UNIQUE_IDS
) -> DataFrame:
    """Count each table's duplicates (rows beyond the first per key); null counts as one key."""
    counts = union_all(
        get_typed(table)
        .groupBy(*table.key)
        .count()
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"'{','.join(table.key)}' AS key_column",
            "coalesce(sum(count), 0) AS row_count",
            "count(*) AS distinct_keys",
        )
        for table in tables
    )
    return counts.selectExpr(
        "*",
        "row_count - distinct_keys AS duplicate_count",
        status("row_count > distinct_keys"),
    )


def check_quantities(
    get_typed: TableProvider,
    quantity_rules: Sequence[tuple[Table, ColumnRule]] = QUANTITY_RULES,
) -> DataFrame:
    """Count out-of-range quantities. Null and unparseable ones pass and are counted separately."""
    counts = union_all(
        get_typed(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"'{rule.column}' AS column_name",
            "count(*) AS row_count",
            f"count_if({rule.fails_if(table)}) AS bad_rows",
            f"count_if({rule.number(table)} IS NULL) AS null_rows",
            f"min({rule.number(table)}) AS min_value",
        )
        for table, rule in quantity_rules
    )
    return counts.selectExpr("*", status("bad_rows > 0"))
