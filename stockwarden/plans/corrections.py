"""Corrections to loaded data: upserts by key, and a diff that previews a month overwrite."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from stockwarden.functions.parsing import is_blank
from stockwarden.operators.rows import max_row_per_key
from stockwarden.quality import validation
from stockwarden.quality.routing import quarantine_rows, with_audit_columns
from stockwarden.run import Run
from stockwarden.sources.files import child
from stockwarden.sources.lake import Lake
from stockwarden.sources.schemas import INVENTORY, PRODUCTS, TableProvider
from stockwarden.sources.scratch import materialize
from stockwarden.sources.stored import StoredTable

REJECTED_CORRECTIONS = "inventory_corrections"


def _join_old_and_new(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on `keys`, packing the non-key columns into the structs `old` and `new`.

    Keys are unique on both sides, so the join is never skewed.
    """
    values = struct(*(name for name in old.columns if name not in keys))
    before = old.select(*keys, values.alias("old"))
    after = new.select(*keys, values.alias("new"))
    return before.join(after, list(keys), "full")


def _upsert(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert whole rows by key, recording the action taken in `merge_action`."""
    action = "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END"
    return (
        _join_old_and_new(stored.drop("merge_action"), changes, keys)
        .selectExpr(*keys, "coalesce(new, old) AS row", f"{action} AS merge_action")
        .select(*keys, "row.*", "merge_action")
    )


def _with_merge_action(table: StoredTable) -> StoredTable:
    """Add `merge_action` to the table's schema. It reads as null from files that lack it."""
    return replace(table, columns=table.columns | {"merge_action": "string"})


def upsert_inventory(
    corrections: DataFrame, masters: TableProvider, lake: Lake, run: Run
) -> DataFrame:
    """Upsert typed corrections into curated inventory, using the latest valid correction per key.

    Invalid corrections are quarantined, and months without a valid correction are not rewritten.
    Returns the table with this run's `merge_action`.
    """
    checked = validation.check_without_uniqueness(corrections, INVENTORY, masters)
    quarantine = lake.quarantine(INVENTORY, REJECTED_CORRECTIONS)
    quarantine.overwrite(quarantine_rows(checked, INVENTORY, run))

    latest = max_row_per_key(
        checked.filter(validation.PASSED), INVENTORY.key, first_by=["landed_at"]
    )
    target = _with_merge_action(lake.curated(INVENTORY))
    target.merge(
        with_audit_columns(latest, INVENTORY, run), partial(_upsert, keys=INVENTORY.key)
    )
    current_run_action = when(col("ingest_run_id") == run.id, col("merge_action"))
    return target.read().withColumn(
        "merge_action", coalesce(current_run_action, lit("kept"))
    )


def products_without_id(lake: Lake) -> StoredTable:
    """Return the table where `upsert_products` quarantines distinct rows with no `product_id`."""
    return StoredTable(
        lake.spark, child(lake.quarantine_path, PRODUCTS.name), PRODUCTS.columns
    )


def upsert_products(updates: DataFrame, lake: Lake) -> DataFrame:
    """Upsert product updates into the curated master, deduplicating it to one row per product.

    The latest update by `landed_at` replaces a product's entire row. Returns the master table with
    its `merge_action`.
    """
    target = _with_merge_action(lake.curated(PRODUCTS))
    id_is_blank = expr(is_blank("product_id"))

    def apply_updates(stored: DataFrame, changes: DataFrame) -> DataFrame:
        combined = stored.select(*PRODUCTS.columns).union(
            changes.select(*PRODUCTS.columns)
        )
        quarantine = products_without_id(lake)
        quarantine.merge(
            combined.filter(id_is_blank), lambda old, new: old.union(new).distinct()
        )
        latest = max_row_per_key(
            changes.filter(~id_is_blank), PRODUCTS.key, first_by=["landed_at"]
        )
        return _upsert(
            max_row_per_key(stored.filter(~id_is_blank), PRODUCTS.key),
            latest,
            PRODUCTS.key,
        )

    target.merge(updates, apply_updates)
    return target.read()


def month_replacement_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """List the curated inventory rows that loading `new` over `old` would add, remove or change."""
    year_month = expr("year(event_date) * 100 + month(event_date)")
    new = materialize(new.select(*INVENTORY.columns))
    months = [month for (month,) in new.select(year_month).distinct().collect()]
    replaced = old.filter(year_month.isin(months)).select(*INVENTORY.columns)

    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    changed_columns = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in INVENTORY.columns
        if name not in INVENTORY.key
    )
    return (
        _join_old_and_new(replaced, new, INVENTORY.key)
        .filter("NOT old <=> new")
        .selectExpr(
            *INVENTORY.key,
            f"{change_type} AS change_type",
            f"if(change_type = 'changed', concat_ws(',', {changed_columns}), NULL) AS changed_columns",
            "old.inventory_on_hand AS old_inventory_on_hand",
            "new.inventory_on_hand AS new_inventory_on_hand",
            "old.units_sold AS old_units_sold",
            "new.units_sold AS new_units_sold",
        )
    )
