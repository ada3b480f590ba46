"""Named queries that run a job on the feeds in `data_dir` and return its output.

Each query uses a new scratch lake under `spark.checkpoint.dir`, so it acts as a dry run of the job
and cannot affect a production lake.
"""

import uuid
from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwarden.actions import run_concurrently
from stockwarden.operators.rows import union_all
from stockwarden.plans import (
    control_totals,
    corrections,
    load,
    prepare,
    publish,
    replay,
)
from stockwarden.plans.drill import run_fault_injection
from stockwarden.plans.incremental import IncrementalLoad
from stockwarden.plans.monitor import write_quality_report
from stockwarden.quality import history, master_data, results
from stockwarden.quality.curated import CuratedTables
from stockwarden.quality.delivery import Delivery
from stockwarden.run import AS_OF, FIRST_RUN, SECOND_RUN, Run
from stockwarden.sources.catalog import Catalog
from stockwarden.sources.feeds import read_export_lines, read_rule_history
from stockwarden.sources.lake import Lake
from stockwarden.sources.schemas import (
    INVENTORY,
    ORDERS,
    PRODUCT_UPDATES,
    PRODUCTS,
    SHIPMENTS,
    SUPPLIERS,
    Table,
)
from stockwarden.sources.scratch import new_folder

RESEND_FEED = "inventory_resend"


def _create_scratch_lake(spark: SparkSession) -> Lake:
    return Lake.under(spark, new_folder(spark, "lake"))


def _build_loaded_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = _create_scratch_lake(spark)
    load.run_load(Delivery.from_parquet(spark, data_dir), lake, FIRST_RUN)
    return lake


def _build_lake_with_resend(spark: SparkSession, data_dir: str) -> Lake:
    """Build a scratch lake by loading the inventory feed and then the resend feed."""
    lake = _create_scratch_lake(spark)
    for feed, run in ((INVENTORY.name, FIRST_RUN), (RESEND_FEED, SECOND_RUN)):
        load.load_fact(
            Delivery.from_parquet(spark, data_dir, feed), INVENTORY, lake, run
        )
    return lake


def _create_scratch_catalog(lake: Lake) -> Catalog:
    return Catalog(lake, prefix=f"retail_{uuid.uuid4().hex[:12]}")


def _load_and_read_curated(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    lake = _create_scratch_lake(spark)
    load.load_curated(Delivery.from_parquet(spark, data_dir), table, lake, FIRST_RUN)
    return (
        lake.curated(table)
        .read()
        .select(*table.columns, "ingest_run_id", *table.month_columns)
    )


def _load_and_read_quarantine(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    lake = _create_scratch_lake(spark)
    load.load_quarantine(Delivery.from_parquet(spark, data_dir), table, lake, FIRST_RUN)
    audit_columns = ["failure_reason", "ingest_run_id", "table_name", "failed_at"]
    return lake.quarantine(table).read().select(*table.columns, *audit_columns)


def _rule_results(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    counts = results.reason_counts(Delivery.from_parquet(spark, data_dir).checked)
    lake.rule_results.overwrite(results.rule_results(counts, FIRST_RUN))
    return lake.rule_results.read()


def curated_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate inventory and write the valid rows, partitioned by month."""
    return _load_and_read_curated(spark, data_dir, INVENTORY)


def curated_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate purchase orders and write the valid rows, partitioned by order month."""
    return _load_and_read_curated(spark, data_dir, ORDERS)


def curated_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate shipments against valid orders and write the valid rows by month received."""
    return _load_and_read_curated(spark, data_dir, SHIPMENTS)


def quarantine_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each invalid inventory row with all the rules it failed."""
    return _load_and_read_quarantine(spark, data_dir, INVENTORY)


def quarantine_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each invalid purchase order with all the rules it failed."""
    return _load_and_read_quarantine(spark, data_dir, ORDERS)


def quarantine_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid shipments, including those whose order is quarantined."""
    return _load_and_read_quarantine(spark, data_dir, SHIPMENTS)


def rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the failed row count for each validation rule."""
    return _rule_results(spark, data_dir, _create_scratch_lake(spark)).drop("engine")


def table_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rule pass rate for each fact table."""
    lake = _create_scratch_lake(spark)
    counts = results.reason_counts(Delivery.from_parquet(spark, data_dir).checked)
    load.write_results(counts, lake, FIRST_RUN)
    return lake.table_scores.read()


def quality_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a load's rule results to the history twice to simulate a retry."""
    lake = _create_scratch_lake(spark)
    earlier_runs = read_rule_history(spark, data_dir)
    write_history = partial(history.record_runs, lake.rule_history, earlier_runs)
    _, latest = run_concurrently(
        spark, [write_history, partial(_rule_results, spark, data_dir, lake)]
    )
    for _attempt in range(2):
        history.record_runs(lake.rule_history, latest)
    return lake.rule_history.read().drop("engine", "run_bucket")


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load before shipments, restart it, and return monthly control totals."""
    delivery = Delivery.from_parquet(spark, data_dir)
    lake = _create_scratch_lake(spark)

    def read_or_fail(table: Table) -> DataFrame:
        if table is SHIPMENTS:
            raise InterruptedError("The load was stopped on purpose.")
        return delivery.raw(table)

    with suppress(InterruptedError):
        load.run_load(Delivery(read_or_fail), lake, FIRST_RUN)
    load.run_load(delivery, lake, FIRST_RUN)
    return control_totals.totals_by_month(lake)


def rerun_replace_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load inventory, then the resend twice, overwriting only the month partitions it covers."""
    lake = _create_scratch_lake(spark)
    load.load_curated(
        Delivery.from_parquet(spark, data_dir), INVENTORY, lake, FIRST_RUN
    )
    resend = Delivery.from_parquet(spark, data_dir, RESEND_FEED)
    for _attempt in range(2):
        load.load_curated(resend, INVENTORY, lake, SECOND_RUN)
    output_columns = [
        *INVENTORY.key,
        "inventory_on_hand",
        "units_sold",
        "price",
        "ingest_run_id",
    ]
    return (
        lake.curated(INVENTORY).read().select(*output_columns, *INVENTORY.month_columns)
    )


def resend_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what the inventory resend would insert, delete and update."""
    old = Delivery.from_parquet(spark, data_dir).curated(INVENTORY)
    new = Delivery.from_parquet(spark, data_dir, RESEND_FEED).curated(INVENTORY)
    return corrections.month_replacement_diff(old, new)


def incremental_inventory_load(
    spark: SparkSession, data_dir: str, increments: int = 3
) -> DataFrame:
    """Load inventory incrementally by landing time and count the stored rows per day."""
    lake = _create_scratch_lake(spark)
    IncrementalLoad(lake).catch_up(
        Delivery.from_parquet(spark, data_dir), FIRST_RUN, increments
    )
    return control_totals.inventory_totals_by_day(lake)


def incremental_order_load(
    spark: SparkSession, data_dir: str, increments: int = 3
) -> DataFrame:
    """Load orders and shipments incrementally, releasing shipments of late-arriving orders."""
    lake = _create_scratch_lake(spark)
    delivery = Delivery.from_parquet(spark, data_dir)
    IncrementalLoad(lake, (ORDERS, SHIPMENTS)).catch_up(delivery, FIRST_RUN, increments)
    return control_totals.totals_by_month(lake, "failure_reason")


def inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the resent rows into curated inventory by key."""
    delivery = Delivery.from_parquet(spark, data_dir)
    lake = _create_scratch_lake(spark)
    load.load_curated(delivery, INVENTORY, lake, FIRST_RUN)
    resent = Delivery.from_parquet(spark, data_dir, RESEND_FEED).typed(INVENTORY)
    merged = corrections.upsert_inventory(resent, delivery.curated, lake, SECOND_RUN)
    return merged.select(*INVENTORY.columns, "merge_action")


def product_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product updates into the stored product master."""
    delivery = Delivery.from_parquet(spark, data_dir)
    lake = _create_scratch_lake(spark)
    lake.curated(PRODUCTS).overwrite(delivery.typed(PRODUCTS))
    return corrections.upsert_products(delivery.typed(PRODUCT_UPDATES), lake)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds, then release quarantined rows whose products arrived in the updates."""
    delivery = Delivery.from_parquet(spark, data_dir)
    product_updates = delivery.typed(PRODUCT_UPDATES).drop("landed_at")

    def read_master(table: Table) -> DataFrame:
        existing = delivery.curated(table)
        return existing.unionByName(product_updates) if table is PRODUCTS else existing

    return replay.replay_quarantine(
        _build_loaded_lake(spark, data_dir), read_master, SECOND_RUN
    )


def prepare_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the POS exports into validated input files for the load and summarise them."""
    delivery = Delivery.from_parquet(spark, data_dir)
    return prepare.prepare_sources(
        read_export_lines(spark, data_dir),
        delivery.typed(PRODUCTS),
        delivery.typed(SUPPLIERS),
        new_folder(spark, "sources"),
    )


def register_lake_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds, register the folders as external tables, and read each by name."""
    catalog = _create_scratch_catalog(_build_loaded_lake(spark, data_dir))
    catalog.register()
    return catalog.describe()


def publish_reporting_views(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the feeds, publish the reporting views, and return each view's row count."""
    catalog = _create_scratch_catalog(_build_loaded_lake(spark, data_dir))
    publish.publish_views(catalog, as_of)
    views = publish.object_row_counts(catalog).filter("object_type = 'view'")
    return views.selectExpr("object_name AS view_name", "row_count")


def restore_lake_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the catalog, load more months, then restore it and count rows in a new session."""
    lake = _build_loaded_lake(spark, data_dir)
    catalog = _create_scratch_catalog(lake)
    definitions = publish.save_definitions(catalog)
    load.run_load(Delivery.from_parquet(spark, data_dir, RESEND_FEED), lake, SECOND_RUN)
    new_session = spark.newSession()
    publish.restore_catalog(new_session, definitions)
    return publish.object_row_counts(
        replace(catalog, lake=replace(lake, spark=new_session))
    )


def lake_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two deliveries into a lake with rule history, writing a quality report after each."""
    lake, reports = _create_scratch_lake(spark), []
    history.record_runs(lake.rule_history, read_rule_history(spark, data_dir))
    second_run = Run(SECOND_RUN.id, FIRST_RUN.started_at + timedelta(days=8))
    for feed, run in ((INVENTORY.name, FIRST_RUN), (RESEND_FEED, second_run)):
        load.run_load(Delivery.from_parquet(spark, data_dir, feed), lake, run)
        history.record_runs(lake.rule_history, lake.rule_results.read())
        reports.append(write_quality_report(lake, new_folder(spark, "quality-report")))
    return union_all(reports)


def exports_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and load the POS exports, then count the rows by validation outcome."""
    lake = _create_scratch_lake(spark)
    masters = Delivery.from_parquet(spark, data_dir).typed
    lines = read_export_lines(spark, data_dir)
    prepare.prepare_and_load(
        lines, masters, new_folder(spark, "sources"), lake, FIRST_RUN
    )
    return control_totals.totals_by_reason(lake)


def lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inventory and resend feeds, then reconcile each delivery against the lake."""
    lake = _build_lake_with_resend(spark, data_dir)

    def reconcile_feed(feed: str) -> DataFrame:
        delivered = Delivery.from_parquet(spark, data_dir, feed).typed(INVENTORY)
        return control_totals.reconcile(lake, delivered).selectExpr(
            f"'{feed}' AS delivery", "*"
        )

    return union_all(map(reconcile_feed, (INVENTORY.name, RESEND_FEED)))


def product_master_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare inventory, including resent months, to the reorder level as of each event date."""
    inventory = _build_lake_with_resend(spark, data_dir).curated(INVENTORY).read()
    tables = map(
        Delivery.from_parquet(spark, data_dir).typed, (PRODUCTS, PRODUCT_UPDATES)
    )
    return master_data.reorder_levels_as_of(inventory, *tables)


def bad_record_drill(
    spark: SparkSession,
    data_dir: str,
    rate: float = 0.02,
    seed: int = 0,
    run_date: date = AS_OF,
) -> DataFrame:
    """Inject faults into a fraction of valid inventory rows and report which the rules detect."""
    tables = CuratedTables.open(spark, data_dir)
    folder = new_folder(spark, "drill")
    return run_fault_injection(
        tables.inventory, tables.rows, folder, run_date, rate, seed
    )
