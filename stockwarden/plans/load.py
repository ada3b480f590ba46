"""Batch load a delivery into curated tables, quarantine tables and quality results.

Every write overwrites the output of earlier attempts, so an interrupted load is safe to rerun.
A rerun with the same run id skips the completed tables and loads only the rest.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame

from stockwarden.actions import cached, run_concurrently
from stockwarden.quality import results, validation
from stockwarden.quality.delivery import Delivery
from stockwarden.quality.routing import curated_rows, quarantine_rows
from stockwarden.run import Run
from stockwarden.sources.files import child, read_text_file, write_text_file
from stockwarden.sources.lake import Lake
from stockwarden.sources.schemas import (
    FACTS,
    INVENTORY,
    MASTERS,
    ORDERS,
    SHIPMENTS,
    Table,
)

log = logging.getLogger(__name__)

# Sequences are loaded concurrently. Within each, a table's rules depend on the preceding table.
_LOAD_SEQUENCES = ((INVENTORY,), (ORDERS, SHIPMENTS))


def run_load(delivery: Delivery, lake: Lake, run: Run) -> None:
    """Load a delivery, overwriting the months it covers and the previous load's quality reports.

    A run id identifies one delivery: use a new id after changing the input of an interrupted load.
    Incrementally loaded tables and their quarantine tables are left untouched.
    """
    tables = [table for table in FACTS if not lake.takes_increments(table)]
    delivery.verify([*tables, *MASTERS])
    log.info(
        "Run %s loads %s",
        run.id,
        ", ".join(table.name for table in (*tables, *MASTERS)),
    )
    sequences = (
        [table for table in sequence if table in tables] for sequence in _LOAD_SEQUENCES
    )
    fact_loads = [
        partial(_load_sequentially, delivery, sequence, lake, run)
        for sequence in sequences
    ]
    run_concurrently(lake.spark, [*fact_loads, partial(load_masters, delivery, lake)])
    write_results(results.quarantine_reason_counts(lake), lake, run)
    for table in FACTS:
        write_text_file(lake.spark, _progress_marker_path(lake, table), "")
    log.info("Run %s is complete", run.id)


def _progress_marker_path(lake: Lake, table: Table) -> str:
    """Return the path of the marker recording which unfinished run, if any, loaded the table."""
    return child(lake.state_folder("load"), table.name)


def _load_sequentially(
    delivery: Delivery, tables: Sequence[Table], lake: Lake, run: Run
) -> None:
    """Load the run's remaining tables in order, caching validation results for later tables."""
    with ExitStack() as stack:
        for table in tables:
            marker_path = _progress_marker_path(lake, table)
            if read_text_file(lake.spark, marker_path) == run.id:
                log.info(
                    "Run %s: %s is kept from the earlier attempt", run.id, table.name
                )
                continue
            write_text_file(lake.spark, marker_path, "")
            checked = stack.enter_context(
                _load_and_cache_fact(delivery, table, lake, run)
            )
            write_text_file(lake.spark, marker_path, run.id)
            delivery = delivery.knowing(table, checked)


def load_fact(delivery: Delivery, table: Table, lake: Lake, run: Run) -> None:
    """Validate a fact table once, and write both its curated and its quarantined rows."""
    with _load_and_cache_fact(delivery, table, lake, run):
        pass


@contextmanager
def _load_and_cache_fact(
    delivery: Delivery, table: Table, lake: Lake, run: Run
) -> Iterator[DataFrame]:
    """Load a fact table with any extra columns, and yield its checked rows, cached until exit."""
    lake.admit_columns(table, delivery.raw(table).columns)
    with cached(delivery.checked(table, by_month=True)) as checked:
        _write_zones(checked, table, lake, run)
        yield checked


def load_curated(delivery: Delivery, table: Table, lake: Lake, run: Run) -> None:
    """Write only a table's valid rows, overwriting their month partitions."""
    _write_curated(delivery.checked(table, by_month=True), table, lake, run)


def load_quarantine(delivery: Delivery, table: Table, lake: Lake, run: Run) -> None:
    """Write only a table's invalid rows, overwriting its quarantine table."""
    _write_quarantine(delivery.checked(table), table, lake, run)


def load_masters(delivery: Delivery, lake: Lake) -> None:
    """Fully overwrite the curated stores, products and suppliers without row validation."""
    delivery.verify(MASTERS)
    for table in MASTERS:
        lake.admit_columns(table, delivery.raw(table).columns)
    writes = [
        partial(lake.curated(table).overwrite, delivery.typed(table))
        for table in MASTERS
    ]
    run_concurrently(lake.spark, writes)


def write_results(reason_counts: DataFrame, lake: Lake, run: Run) -> None:
    """Overwrite the rule results and table scores with those of this run."""
    lake.rule_results.overwrite(results.rule_results(reason_counts, run))
    lake.table_scores.overwrite(results.table_scores(lake.rule_results.read()))


def _write_zones(checked: DataFrame, table: Table, lake: Lake, run: Run) -> None:
    """Write both zones. Counting first populates the cache, so validation runs only once."""
    count_exprs = (f"count_if({validation.PASSED})", f"count_if({validation.FAILED})")
    passed, failed = checked.selectExpr(*count_exprs).first()
    writes = (_write_curated, _write_quarantine)
    run_concurrently(
        lake.spark, [partial(write, checked, table, lake, run) for write in writes]
    )
    log.info(
        "Run %s: %s has %d passed and %d failed rows",
        run.id,
        table.name,
        passed,
        failed,
    )


def _write_curated(
    checked_by_month: DataFrame, table: Table, lake: Lake, run: Run
) -> None:
    curated = curated_rows(checked_by_month, table, run)
    lake.curated(table).replace_partitions(
        curated, arranged=validation.has_unique_key(table)
    )


def _write_quarantine(checked: DataFrame, table: Table, lake: Lake, run: Run) -> None:
    lake.quarantine(table).overwrite(quarantine_rows(checked, table, run))
