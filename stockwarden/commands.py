"""Job entry points that take paths and ids, for use by the CLI and schedulers.

The first line of each docstring is the command's help text.
"""

import logging
from datetime import date

from pyspark.sql import SparkSession

from stockwarden.named_queries import get_named_queries
from stockwarden.operators.rows import aggregate_by
from stockwarden.plans import compaction, control_totals, corrections
from stockwarden.plans.drill import run_fault_injection
from stockwarden.plans.incremental import IncrementalLoad
from stockwarden.plans.load import load_masters, run_load, write_results
from stockwarden.plans.monitor import write_quality_report
from stockwarden.plans.prepare import prepare_and_load, prepare_sources
from stockwarden.plans.publish import publish_views, refresh_dashboards
from stockwarden.plans.replay import replay_quarantine
from stockwarden.quality import history, preflight
from stockwarden.quality.curated import CuratedTables
from stockwarden.quality.delivery import Delivery
from stockwarden.quality.results import quarantine_reason_counts
from stockwarden.run import Run
from stockwarden.sources.catalog import Catalog
from stockwarden.sources.feeds import read_export_files
from stockwarden.sources.files import child
from stockwarden.sources.lake import Lake
from stockwarden.sources.schemas import (
    FACTS,
    INVENTORY,
    ORDERS,
    PRODUCT_UPDATES,
    PRODUCTS,
    SHIPMENTS,
    SUPPLIERS,
)
from stockwarden.streaming.intake import Deduplication, Routing, RuleFailureCounts
from stockwarden.streaming.matching import ShipmentMatching
from stockwarden.streaming.stock import CurrentStock, DailyStockouts

log = logging.getLogger(__name__)

INCREMENTAL_FEEDS = {
    "inventory": (INVENTORY,),
    "orders": (ORDERS, SHIPMENTS),
    "all": FACTS,
}

STREAM_JOBS = {
    "routing": Routing,
    "dedup": Deduplication,
    "rule-failures": RuleFailureCounts,
    "daily-stockouts": DailyStockouts,
    "current-stock": CurrentStock,
    "shipment-matching": ShipmentMatching,
}


def prepare(spark: SparkSession, delivery: Delivery, exports: str, output: str) -> None:
    """Convert point-of-sale export files into validated CSV input for the load.

    Only the products and suppliers tables are read from the delivery.
    """
    delivery.require_apart_from(output)
    lines = read_export_files(spark, exports)
    summary = prepare_sources(
        lines, delivery.typed(PRODUCTS), delivery.typed(SUPPLIERS), output
    )
    log.info("Prepared %s: %s", output, summary.first().asDict())


def load_exports(
    delivery: Delivery, exports: str, output: str, lake: Lake, run: Run
) -> None:
    """Prepare point-of-sale export files in the output directory, then load them."""
    delivery.require_apart_from(output)
    prepare_and_load(
        read_export_files(lake.spark, exports), delivery.typed, output, lake, run
    )


def check(delivery: Delivery) -> None:
    """Fail if a delivery has duplicate ids, broken foreign keys or invalid quantities."""
    preflight.require_passed(
        preflight.check_unique_ids(delivery.typed),
        preflight.check_foreign_keys(delivery.typed),
        preflight.check_quantities(delivery.typed),
    )
    log.info("The delivery passes all checks")


def load(delivery: Delivery, lake: Lake, run: Run) -> None:
    """Validate a delivery and write curated tables, quarantined rows and quality results."""
    run_load(delivery, lake, run)


def record_history(lake: Lake) -> None:
    """Add the latest load's rule results to the history and log any resulting alerts."""
    latest_results = lake.rule_results.read()
    history.record_runs(lake.rule_history, latest_results)
    alerts = history.detect_alerts(lake.rule_history.read())
    # Safe to collect: the history holds only one row per rule for the latest run.
    for alert in alerts.join(latest_results, "ingest_run_id", "left_semi").collect():
        log.warning("Quality alert: %s", alert.asDict())


def load_new(
    delivery: Delivery, lake: Lake, run: Run, feeds: str, increments: int
) -> None:
    """Incrementally load the rows that have landed since the previous run.

    Master tables are overwritten, and the quality results cover all quarantined rows.
    """
    IncrementalLoad(lake, INCREMENTAL_FEEDS[feeds]).catch_up(delivery, run, increments)
    load_masters(delivery, lake)
    write_results(quarantine_reason_counts(lake), lake, run)


def compact(lake: Lake, target_mib: int) -> None:
    """Compact small files in the monthly partitions of the curated fact tables."""
    for table in FACTS:
        months = compaction.compact(lake.curated(table), target_mib * 2**20)
        log.info("Compacted %d months of %s", len(months), table.name)


def reconcile(delivery: Delivery, lake: Lake, output: str) -> None:
    """Count the lake's matched, missing and extra fact rows against a delivery, by month."""
    for table in FACTS:
        counts = control_totals.reconcile(lake, delivery.typed(table), table)
        counts.write.parquet(
            child(output, f"reconciled_{table.name}"), mode="overwrite"
        )


def monitor(lake: Lake, output: str) -> None:
    """Write the lake's quality report: status, trend, alerts, quarantine and pass rates."""
    write_quality_report(lake, output).show(truncate=False)


def drill(lake: Lake, output: str, run_day: date, rate: float, seed: int) -> None:
    """Inject faults into a copy of the curated stock reports and count those the rules detect."""
    tables = CuratedTables.of_lake(lake)
    faults = run_fault_injection(
        tables.inventory, tables.rows, output, run_day, rate, seed
    )
    detected_sql = "count_if(failure_reason <> '')"
    aggregate_by(faults, ["issue"], spoiled="count(*)", caught=detected_sql).show(
        truncate=False
    )


def upsert_inventory(delivery: Delivery, lake: Lake, run: Run) -> None:
    """Validate corrected stock reports against the lake's master tables and upsert them by key."""
    corrections.upsert_inventory(
        delivery.typed(INVENTORY), CuratedTables.of_lake(lake).rows, lake, run
    )


def upsert_products(delivery: Delivery, lake: Lake) -> None:
    """Apply a delivery's product updates to the lake's product master."""
    corrections.upsert_products(delivery.typed(PRODUCT_UPDATES), lake)


def replay(lake: Lake, run: Run) -> None:
    """Release quarantined rows that pass validation against the current master tables."""
    replay_quarantine(lake, CuratedTables.of_lake(lake).rows, run).show(truncate=False)


def publish(lake: Lake, prefix: str, as_of: date | None) -> None:
    """Register the lake's tables in the catalog and create the reporting views over them."""
    definitions = publish_views(Catalog(lake, prefix), as_of)
    if lake.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "This catalog ends with its session. To restore it, run %s", definitions
        )


def dashboards(lake: Lake, run: Run, output: str) -> None:
    """Refresh the datasets for the inventory and quality dashboards."""
    refresh_dashboards(lake, run, output)


def stream(
    spark: SparkSession,
    delivery: Delivery,
    job: str,
    landing: str,
    output: str,
    checkpoint: str,
    every: str | None,
    files_per_batch: int | None,
) -> None:
    """Run a streaming job over landing Parquet files, using a delivery's master tables."""
    stream_job = STREAM_JOBS[job](
        spark, landing, output, checkpoint, delivery.typed, files_per_batch
    )
    if every:
        stream_job.run_every(every)
    else:
        stream_job.run_available(flush=True)


def query(
    spark: SparkSession, name: str, data: str, save_to: str | None, options: list[tuple]
) -> None:
    """Run a named query and preview the result or write it to a new Parquet directory."""
    result = get_named_queries()[name](spark, data, **dict(options))
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=60)
