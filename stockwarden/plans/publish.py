"""Publish a lake as catalog views and dashboard datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwarden.operators.rows import union_all
from stockwarden.quality.curated import CuratedTables
from stockwarden.quality.results import quarantine_reason_counts
from stockwarden.reports.dashboards import (
    refresh_inventory_dashboard,
    refresh_quality_dashboard,
)
from stockwarden.reports.views import BUSINESS_VIEWS, MONITORING_VIEWS, get_view_sql
from stockwarden.run import Run
from stockwarden.sources.catalog import CURATED, QUALITY, Catalog
from stockwarden.sources.files import child, read_text_file, write_text_file
from stockwarden.sources.lake import Lake
from stockwarden.sources.schemas import FACTS, INVENTORY, PRODUCTS, SHIPMENTS, SUPPLIERS

_AREAS = dict.fromkeys(BUSINESS_VIEWS, CURATED) | dict.fromkeys(
    MONITORING_VIEWS, QUALITY
)
_STATEMENT_END = ";\n\n"


def _view_inputs(catalog: Catalog) -> dict[str, str]:
    """Map each placeholder in the view definitions to a catalog table or subquery."""
    inventory = catalog.name(CURATED, INVENTORY.name)
    quarantine = {
        table: catalog.name(QUALITY, f"quarantine_{table.name}") for table in FACTS
    }
    reason_counts_sql = " UNION ALL ".join(
        f"SELECT table_name, failure_reason, count(*) AS row_count FROM {name} GROUP BY ALL"
        for name in quarantine.values()
    )
    outcomes_sql = (
        f"SELECT true AS passed FROM {inventory}"
        f" UNION ALL SELECT false AS passed FROM {quarantine[INVENTORY]}"
    )
    return {
        "inventory": inventory,
        "products": catalog.name(CURATED, PRODUCTS.name),
        "shipments": catalog.name(CURATED, SHIPMENTS.name),
        "suppliers": catalog.name(CURATED, SUPPLIERS.name),
        "rule_results": catalog.name(QUALITY, "dq_rule_results"),
        "reason_counts": f"({reason_counts_sql})",
        "inventory_outcomes": f"({outcomes_sql})",
    }


def _build_view_statements(catalog: Catalog, as_of: date | None) -> list[str]:
    inputs = _view_inputs(catalog)
    return [
        f"CREATE OR REPLACE VIEW {catalog.name(area, f'vw_{name}')} AS\n"
        + get_view_sql(name, as_of).format(**inputs).rstrip()
        for name, area in _AREAS.items()
    ]


def publish_views(catalog: Catalog, as_of: date | None = None) -> str:
    """Register the lake's tables and create or replace a `vw_<name>` for each reporting view.

    Views are not materialized, so they reflect current table data. Without `as_of`, freshness uses
    the UTC date at query time. Also calls `save_definitions` and returns the saved file's path.
    """
    catalog.register()
    for statement in _build_view_statements(catalog, as_of):
        catalog.lake.spark.sql(statement)
    return save_definitions(catalog, as_of)


def save_definitions(catalog: Catalog, as_of: date | None = None) -> str:
    """Save the DDL for all databases, tables and views in the lake, and return the file's path."""
    path = child(catalog.lake.results_path, "catalog.sql")
    statements = [*catalog.statements(), *_build_view_statements(catalog, as_of)]
    write_text_file(
        catalog.lake.spark, path, "".join(sql + _STATEMENT_END for sql in statements)
    )
    return path


def restore_catalog(spark: SparkSession, path: str) -> None:
    """Run the saved DDL in any session, picking up month partitions loaded since it was saved."""
    if not (script := read_text_file(spark, path)):
        raise FileNotFoundError(f"There are no saved definitions at {path}.")
    for statement in filter(None, script.split(_STATEMENT_END)):
        spark.sql(statement)


def object_row_counts(catalog: Catalog) -> DataFrame:
    """Query every table and view by name and count its rows."""
    tables = [(name, "table", area) for area, name, _stored in catalog.tables()]
    views = [(f"vw_{name}", "view", area) for name, area in _AREAS.items()]
    return union_all(
        catalog.lake.spark.table(catalog.name(area, name)).selectExpr(
            f"'{name}' AS object_name",
            f"'{object_type}' AS object_type",
            f"'{area}' AS area",
            "count(*) AS row_count",
        )
        for name, object_type, area in tables + views
    )


def refresh_dashboards(lake: Lake, run: Run, output_dir: str) -> None:
    """Rebuild the `inventory` and `quality` dashboard datasets in `output_dir` from the lake."""
    tables = CuratedTables.of_lake(lake)
    inputs = [
        tables.rows(table) for table in (INVENTORY, SHIPMENTS, PRODUCTS, SUPPLIERS)
    ]
    refresh_inventory_dashboard(*inputs, child(output_dir, "inventory"))
    passed_counts = tables.inventory.selectExpr(
        f"'{INVENTORY.name}' AS table_name",
        "'' AS failure_reason",
        "count(*) AS row_count",
    )
    reason_counts = passed_counts.unionByName(quarantine_reason_counts(lake))
    refresh_quality_dashboard(reason_counts, run, child(output_dir, "quality"))
