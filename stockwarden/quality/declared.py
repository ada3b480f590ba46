"""Declarative column-level rules that report failures without quarantining rows.

They cover data the load does not reject, such as the product master and orders with no date.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stockwarden.functions.parsing import as_number
from stockwarden.operators.rows import union_all
from stockwarden.operators.skew import skew_aware_join
from stockwarden.quality.results import status
from stockwarden.sources.schemas import (
    INVENTORY,
    ORDERS,
    PRODUCTS,
    SUPPLIERS,
    Table,
    TableProvider,
)

_FAILURE_CONDITIONS = {
    "complete": "{column} IS NULL",
    "non_negative": "{number} < 0",
    "positive": "{number} <= 0",
    "exists": "_known_{column} IS NULL",
}


@dataclass(frozen=True)
class ColumnRule:
    """A column check: `complete`, `non_negative`, `positive` or `exists` (requires `parent`)."""

    check: str
    column: str
    parent: Table | None = None

    def number(self, table: Table) -> str:
        """Return SQL for the column's numeric value; master tables store numbers as strings."""
        return (
            as_number(self.column)
            if table.columns[self.column] == "string"
            else self.column
        )

    def fails_if(self, table: Table) -> str:
        """Return a SQL predicate matching failing rows. Null numbers fail only `complete`."""
        return _FAILURE_CONDITIONS[self.check].format(
            column=self.column, number=self.number(table)
        )


# Column checks declared by each table's owners.
DECLARED_RULES = {
    INVENTORY: (
        ColumnRule("complete", "product_id"),
        ColumnRule("complete", "store_id"),
        ColumnRule("complete", "event_date"),
        ColumnRule("non_negative", "inventory_on_hand"),
        ColumnRule("non_negative", "units_sold"),
        ColumnRule("non_negative", "units_ordered"),
        ColumnRule("positive", "price"),
    ),
    PRODUCTS: (
        ColumnRule("complete", "product_id"),
        ColumnRule("complete", "supplier_id"),
        ColumnRule("non_negative", "reorder_level"),
        ColumnRule("positive", "reorder_quantity"),
        ColumnRule("exists", "supplier_id", parent=SUPPLIERS),
    ),
    ORDERS: (
        ColumnRule("complete", "po_id"),
        ColumnRule("complete", "supplier_id"),
        ColumnRule("complete", "order_date"),
        ColumnRule("positive", "order_qty"),
    ),
}


def run_declared_rules(
    read_typed: TableProvider,
    table_rules: Mapping[Table, Sequence[ColumnRule]] = DECLARED_RULES,
) -> DataFrame:
    """Count the failing rows for each declared rule, in one pass per table."""
    counts = union_all(
        _count_failures(read_typed, table, rules)
        for table, rules in table_rules.items()
    )
    return counts.selectExpr("*", status("failed_row_count > 0"))


def _count_failures(
    read_typed: TableProvider, table: Table, rules: Sequence[ColumnRule]
) -> DataFrame:
    df = read_typed(table)
    for rule in rules:
        if rule.parent:
            ids = (
                read_typed(rule.parent)
                .select(*rule.parent.key)
                .toDF(rule.column)
                .distinct()
            )
            parent_keys = ids.selectExpr("*", f"true AS _known_{rule.column}")
            df = skew_aware_join(
                df, parent_keys, [rule.column], probe=read_typed(table)
            )
    result_structs = ", ".join(
        f"struct('{table.name}' AS table_name, '{rule.column}' AS column_name,"
        f" '{rule.check}' AS check_name, count(*) AS checked_rows,"
        f" count_if({rule.fails_if(table)}) AS failed_row_count)"
        for rule in rules
    )
    return df.selectExpr(f"array({result_structs}) AS results").selectExpr(
        "inline(results)"
    )
