"""Master data diagnostics: duplicate ids, misspelt references, and product change history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import lag, struct, upper

from stockwarden.functions.days import LANDING_DATE
from stockwarden.functions.parsing import as_number, is_blank
from stockwarden.functions.text import strip_whitespace
from stockwarden.operators.ordered import with_lookback_columns
from stockwarden.operators.rows import max_row_per_key, aggregate_by, union_all
from stockwarden.operators.skew import skew_aware_join
from stockwarden.quality.rules import KNOWN_PRODUCT, KNOWN_STORE
from stockwarden.quality.validation import reason_contains_rule_sql
from stockwarden.sources.schemas import (
    INVENTORY,
    MASTERS,
    PRODUCTS,
    Table,
    TableProvider,
)
from stockwarden.sources.scratch import materialize


def find_conflicts(
    get_typed: TableProvider, tables: Sequence[Table] = MASTERS
) -> DataFrame:
    """List duplicate master ids and the columns in which their rows conflict.

    The load does not reject these ids, so views that join a master table double-count their facts.
    """
    return union_all(_find_table_conflicts(get_typed(table), table) for table in tables)


def _find_table_conflicts(df: DataFrame, table: Table) -> DataFrame:
    (key,) = table.key
    conflicts_sql = ", ".join(
        f"if(min({name}) < max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in table.columns
        if name != key
    )
    versions = aggregate_by(
        df.dropna(subset=key), list(table.columns), entries="count(*)"
    )
    id_stats = aggregate_by(
        versions.selectExpr("*", f"'{table.name}' AS table_name", f"{key} AS id"),
        ["table_name", "id"],
        copies="sum(entries)",
        versions="count(*)",
        conflicting_columns=f"nullif(concat_ws(',', {conflicts_sql}), '')",
    )
    return id_stats.filter("copies > 1")


def find_misspelt_ids(
    quarantined_inventory: DataFrame, get_master: TableProvider
) -> DataFrame:
    """Match unknown store and product ids to a unique master id, ignoring case and padding.

    `only_reason_rows` counts the reports that fail no other rule.
    """
    rules_by_key = {rule.parent.key[0]: rule for rule in (KNOWN_STORE, KNOWN_PRODUCT)}
    references_sql = ", ".join(
        f"struct('{key}' AS key_column, {key} AS reported_id, {reason_contains_rule_sql(rule)} AS is_unknown,"
        f" failure_reason = '{rule.name}' AS is_only_reason)"
        for key, rule in rules_by_key.items()
    )
    unknown_ids = aggregate_by(
        quarantined_inventory.selectExpr(f"inline(array({references_sql}))").filter(
            "is_unknown"
        ),
        ["key_column", "reported_id"],
        quarantined_rows="count(*)",
        only_reason_rows="count_if(is_only_reason)",
    )
    master_ids = union_all(
        get_master(rule.parent).selectExpr(f"'{key}' AS key_column", f"{key} AS id")
        for key, rule in rules_by_key.items()
    )
    unambiguous_ids = aggregate_by(
        master_ids.withColumn("plain_id", upper(strip_whitespace("id"))),
        ["key_column", "plain_id"],
        master_id="if(min(id) = max(id), min(id), NULL)",
    ).filter("master_id IS NOT NULL AND plain_id <> ''")
    return (
        unknown_ids.withColumn("plain_id", upper(strip_whitespace("reported_id")))
        .join(unambiguous_ids, ["key_column", "plain_id"])
        .select(
            "key_column",
            "reported_id",
            "master_id",
            "quarantined_rows",
            "only_reason_rows",
        )
    )


def product_changes(products: DataFrame, updates: DataFrame) -> DataFrame:
    """List each value that an update changed compared with the product's previous version.

    The master row is a product's first version. Ties on `landed_at` resolve to the maximum row.
    """
    value_columns = [name for name in PRODUCTS.columns if name not in PRODUCTS.key]

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        return {"old": lag(struct(*value_columns)).over(window)}

    combined_df = products.unionByName(updates, allowMissingColumns=True)
    keyed_df = combined_df.filter(f"NOT {is_blank('product_id')}")
    versions = max_row_per_key(keyed_df, [*PRODUCTS.key, "landed_at"])
    comparisons_sql = ", ".join(
        f"struct('{name}' AS column_name, old.{name} AS old_value, {name} AS new_value)"
        for name in value_columns
    )
    return (
        with_lookback_columns(
            versions, PRODUCTS.key, ["landed_at"], 1, build_lookback_columns
        )
        .filter("landed_at IS NOT NULL")
        .selectExpr(
            "product_id", "landed_at AS changed_at", f"inline(array({comparisons_sql}))"
        )
        .filter("NOT old_value <=> new_value")
    )


def reorder_levels_as_of(
    reports: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compare each stock report with the reorder level in effect on its event date.

    The master row is the initial version; an update takes effect on its UTC landing date. Each
    product's versions, at most one per calendar day, are joined as one array to avoid fan-out.
    """
    combined_df = updates.unionByName(products, allowMissingColumns=True)
    dated_df = combined_df.selectExpr(
        *PRODUCTS.columns, "landed_at", f"{LANDING_DATE} AS valid_from"
    )
    daily_versions = max_row_per_key(
        dated_df, ["product_id", "valid_from"], first_by=["landed_at"]
    )
    version_sql = f"struct(valid_from, {as_number('reorder_level')} AS level)"
    versions = aggregate_by(
        daily_versions, PRODUCTS.key, versions=f"collect_list({version_sql})"
    )
    as_of_sql = "array_max(filter(versions, it -> it.valid_from IS NULL OR it.valid_from <= event_date))"
    joined_df = skew_aware_join(
        reports, materialize(versions), PRODUCTS.key
    ).selectExpr("*", f"{as_of_sql} AS held")
    return joined_df.selectExpr(
        *INVENTORY.key,
        "inventory_on_hand",
        "held.level AS reorder_level",
        "held.valid_from",
        "inventory_on_hand <= held.level AS needs_reorder",
        "held.level - inventory_on_hand AS units_below_threshold",
    )
