"""Release quarantined rows once their missing master data has arrived.

Only quarantined rows are revalidated. Released rows are appended to their curated month partitions
as new files, so existing curated data is never rewritten.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockwarden.actions import run_concurrently
from stockwarden.operators.rows import union_all
from stockwarden.operators.skew import skew_aware_join
from stockwarden.quality import validation
from stockwarden.quality.routing import curated_rows, with_quarantine_columns
from stockwarden.quality.rules import DUPLICATE_KEY, RULES
from stockwarden.run import Run
from stockwarden.sources.files import child
from stockwarden.sources.journal import Journal
from stockwarden.sources.lake import Lake
from stockwarden.sources.schemas import (
    FACTS,
    INVENTORY,
    ORDERS,
    SHIPMENTS,
    Table,
    TableProvider,
)
from stockwarden.sources.scratch import materialize


def replay_quarantine(lake: Lake, masters: TableProvider, run: Run) -> DataFrame:
    """Move quarantined rows that are now valid to curated, processing orders before shipments.

    Released rows are tagged with this run's id. Returns one row of counts per fact table.
    """

    def read_parent(table: Table) -> DataFrame:
        return lake.curated(table).read() if table in FACTS else masters(table)

    def replay_in_order(*tables: Table) -> DataFrame:
        return union_all(
            _replay_table(lake, table, read_parent, run) for table in tables
        )

    replays = [
        partial(replay_in_order, INVENTORY),
        partial(replay_in_order, ORDERS, SHIPMENTS),
    ]
    return union_all(run_concurrently(lake.spark, replays))


def _replay_table(
    lake: Lake, table: Table, read_parent: TableProvider, run: Run
) -> DataFrame:
    curated = lake.curated(table)
    quarantine = lake.quarantine(table)
    journal = Journal(lake.spark, child(lake.state_folder("replay"), table.name))
    journal.recover(partial(_publish, lake, table, resumed=True))

    quarantined = quarantine.read()
    checked = validation.check_without_uniqueness(quarantined, table, read_parent)
    if DUPLICATE_KEY in RULES[table]:
        checked = _with_duplicate_failures(checked, table, curated.read())
    released = curated_rows(checked, table, run)
    remaining = with_quarantine_columns(checked.filter(validation.FAILED), table, run)

    count_before = quarantined.count()
    journal.commit(
        released.unionByName(remaining), run.id, partial(_publish, lake, table)
    )
    count_after = quarantine.read().count()
    return curated.read().selectExpr(
        f"'{table.name}' AS table_name",
        f"{count_before}L AS quarantined_before",
        f"{count_before - count_after}L AS released_rows",
        f"{count_after}L AS quarantined_after",
        "count(*) AS curated_after",
    )


def _with_duplicate_failures(
    checked: DataFrame, table: Table, curated: DataFrame
) -> DataFrame:
    """Flag rows that were quarantined as duplicates or whose key now exists in curated."""
    was_duplicate = validation.reason_contains_rule_sql(DUPLICATE_KEY)
    releasable = checked.filter(f"{validation.PASSED} AND NOT {was_duplicate}").select(
        *table.key
    )
    existing_keys = curated.select(*table.key).join(
        materialize(releasable), list(table.key), "left_semi"
    )
    flagged = skew_aware_join(
        checked, materialize(existing_keys.selectExpr("*", "true AS _taken")), table.key
    )
    is_duplicate = f"{was_duplicate} OR _taken"
    return validation.add_failure(flagged, table, DUPLICATE_KEY, is_duplicate).drop(
        "_taken"
    )


def _publish(
    lake: Lake, table: Table, outcome: DataFrame, run_id: str, resumed: bool = False
) -> None:
    curated = lake.curated(table)
    quarantine = lake.quarantine(table)
    released = outcome.filter("failure_reason = ''").select(*curated.columns)
    remaining = outcome.filter("failure_reason <> ''")
    if resumed:
        already_appended = curated.read().filter(col("ingest_run_id") == run_id)
        released = released.exceptAll(already_appended)
    writes = [
        partial(curated.append, released),
        partial(quarantine.overwrite, remaining),
    ]
    run_concurrently(lake.spark, writes)
