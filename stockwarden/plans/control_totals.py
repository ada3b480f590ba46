"""Control totals computed from stored lake tables, for reconciling a load with its input."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from stockwarden.operators.rows import aggregate_by, union_all
from stockwarden.operators.sized import aggregate_high_cardinality, num_partitions_for
from stockwarden.quality.routing import with_month
from stockwarden.quality.rules import DUPLICATE_KEY
from stockwarden.quality.validation import reason_contains_rule_sql
from stockwarden.sources.lake import Lake
from stockwarden.sources.schemas import (
    FACTS,
    INVENTORY,
    MASTERS,
    ORDERS,
    SHIPMENTS,
    Table,
)
from stockwarden.sources.stored import StoredTable

_MAIN_QUANTITY = {
    INVENTORY: "units_sold",
    ORDERS: "order_qty",
    SHIPMENTS: "quantity_received",
}
_NO_REASON = "'' AS failure_reason"


def _iter_zone_tables(lake: Lake) -> Iterator[tuple[Table, list[str], StoredTable]]:
    """Yield each table in each of its zones, with SQL expressions for `table_name` and `zone`."""
    zones = (
        ("curated", lake.curated, FACTS + MASTERS),
        ("quarantine", lake.quarantine, FACTS),
    )
    for zone, get_stored, tables in zones:
        for table in tables:
            yield table, [
                f"'{table.name}' AS table_name",
                f"'{zone}' AS zone",
            ], get_stored(table)


def totals_by_table(lake: Lake) -> DataFrame:
    """Count the rows in each of the eleven tables that a load writes."""
    stored_tables = [
        *(("curated", table.name, lake.curated(table)) for table in FACTS + MASTERS),
        *(("quarantine", table.name, lake.quarantine(table)) for table in FACTS),
        ("quality", "rule_results", lake.rule_results),
        ("quality", "table_scores", lake.table_scores),
    ]
    return union_all(
        stored.read().selectExpr(
            f"'{zone}' AS zone", f"'{name}' AS table_name", "count(*) AS row_count"
        )
        for zone, name, stored in stored_tables
    )


def totals_by_reason(lake: Lake) -> DataFrame:
    """Count the stored rows of all six tables by zone and failure reason."""
    df = union_all(
        stored.read().selectExpr(
            *label_exprs, "failure_reason" if table in FACTS else _NO_REASON
        )
        for table, label_exprs, stored in _iter_zone_tables(lake)
    )
    return aggregate_by(df, df.columns, row_count="count(*)")


def totals_by_column(lake: Lake) -> DataFrame:
    """Count non-null values and sum string lengths or numeric values per source column and zone."""

    def build_totals_sql(name: str, dtype: str) -> str:
        length_sum = f"sum(length({name}))" if dtype == "string" else "bigint(NULL)"
        numeric_sum = f"sum({name})" if dtype == "double" else "double(NULL)"
        return f"""struct('{name}' AS column_name, count({name}) AS filled_rows,
            {length_sum} AS text_length, {numeric_sum} AS number_sum)"""

    def compute_totals(
        table: Table, label_exprs: list[str], stored: StoredTable
    ) -> DataFrame:
        source_columns = table.columns | dict.fromkeys(stored.optional, "string")
        structs = ", ".join(
            build_totals_sql(*column) for column in source_columns.items()
        )
        return (
            stored.read()
            .selectExpr(f"array({structs}) AS it")
            .selectExpr(*label_exprs, "inline(it)")
        )

    return union_all(
        compute_totals(*zone_table) for zone_table in _iter_zone_tables(lake)
    )


def totals_by_month(lake: Lake, *extra_keys: str) -> DataFrame:
    """Count stored fact rows and sum their main quantity by table, zone, month and `extra_keys`."""
    keys = ["table_name", "zone", "year", "month", *extra_keys]
    df = union_all(
        get_stored(table)
        .read()
        .selectExpr(
            f"'{table.name}'",
            f"'{zone}'",
            *table.month_columns,
            *extra_keys,
            quantity_col,
        )
        .toDF(*keys, "quantity")
        for table, quantity_col in _MAIN_QUANTITY.items()
        for zone, get_stored in (
            ("curated", lake.curated),
            ("quarantine", lake.quarantine),
        )
    )
    return aggregate_by(df, keys, row_count="count(*)", quantity="sum(quantity)")


def inventory_totals_by_day(lake: Lake) -> DataFrame:
    """Count each day's stored inventory rows by validation outcome, and sum curated units sold."""
    columns = ["event_date", "units_sold", "failure_reason"]
    curated = lake.curated(INVENTORY).read().selectExpr(*columns, "true AS passed")
    quarantined = (
        lake.quarantine(INVENTORY).read().selectExpr(*columns, "false AS passed")
    )
    return aggregate_by(
        curated.unionByName(quarantined),
        ["event_date"],
        curated_rows="count_if(passed)",
        quarantined_rows="count_if(NOT passed)",
        duplicate_rows=f"count_if(NOT passed AND {reason_contains_rule_sql(DUPLICATE_KEY)})",
        curated_units_sold="sum(units_sold) FILTER (WHERE passed)",
    )


def reconcile(lake: Lake, delivered: DataFrame, table: Table = INVENTORY) -> DataFrame:
    """Match a delivery's typed rows one-to-one with identical stored rows, curated rows first.

    For each month that the delivery covers, counts the rows matched in each zone, the unmatched
    `missing_rows`, and the `other_rows` that are stored but were not delivered. Identical rows are
    aggregated rather than joined, so duplicates cannot cause a join explosion.
    """
    sides = {
        "sent": delivered,
        "curated": lake.curated(table).read(),
        "held": lake.quarantine(table).read(),
    }
    df = union_all(
        sides[side].selectExpr(*table.columns, f"'{side}' AS side") for side in sides
    )
    count_exprs = {side: f"count_if(side = '{side}')" for side in sides}
    num_partitions = num_partitions_for(lake.spark, df.count())
    row_counts = aggregate_high_cardinality(
        df, list(table.columns), num_partitions, df.select(*table.key), **count_exprs
    )
    return aggregate_by(
        with_month(row_counts, table),
        table.month_columns,
        delivered_rows="sum(sent)",
        in_curated="sum(least(sent, curated))",
        in_quarantine="sum(least(greatest(sent - curated, 0), held))",
        missing_rows="sum(greatest(sent - curated - held, 0))",
        other_rows="sum(greatest(curated + held - sent, 0))",
    ).filter("delivered_rows > 0")
