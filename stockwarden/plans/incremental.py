"""Incrementally load newly landed rows, producing the same result as a full reload.

Only the new rows are validated, and they are appended to their month partitions. A stored row's
validation result can change in two ways: an inventory row fails when a duplicate of its key
arrives, and a shipment's unknown-order failure is cleared when its order arrives. Both cases are
detected from key columns alone, and only the affected partitions of each zone are rewritten.
"""

import json
import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct, when

from stockwarden.actions import run_concurrently
from stockwarden.operators.rows import union_all
from stockwarden.operators.sized import aggregate_high_cardinality, num_partitions_for
from stockwarden.operators.skew import fits_single_task, skew_aware_join
from stockwarden.quality import validation
from stockwarden.quality.delivery import Delivery
from stockwarden.quality.routing import (
    with_audit_columns,
    with_month,
    with_quarantine_columns,
)
from stockwarden.quality.rules import DUPLICATE_KEY, KNOWN_ORDER
from stockwarden.run import Run
from stockwarden.sources.feeds import (
    filter_by_landing_time,
    landing_time_boundaries,
    cast_to_schema,
)
from stockwarden.sources.files import child, list_names, make_folder, write_text_file
from stockwarden.sources.journal import Journal
from stockwarden.sources.lake import Lake
from stockwarden.sources.schemas import (
    INVENTORY,
    ORDERS,
    SHIPMENTS,
    Table,
    TableProvider,
)
from stockwarden.sources.scratch import materialize
from stockwarden.sources.stored import StoredTable

log = logging.getLogger(__name__)

_WATERMARK_FORMAT = "%Y%m%dT%H%M%S.%fZ"
_ZONES = ("curated", "quarantine")


@dataclass(frozen=True)
class IncrementalLoad:
    """Incrementally loads a lake's fact `tables` from raw feeds. List orders before shipments.

    Each table has its own watermark and journal, so a load can safely stop between tables.
    """

    lake: Lake
    tables: tuple[Table, ...] = (INVENTORY,)

    def loaded_until(self, table: Table = INVENTORY) -> datetime | None:
        """Return the table's landing-time watermark, or None before the first increment."""
        watermarks = list_names(
            self.lake.spark, child(self.lake.increment_state(table), "marks")
        )
        return max(
            (datetime.fromisoformat(watermark) for watermark in watermarks),
            default=None,
        )

    def catch_up(self, delivery: Delivery, run: Run, increments: int = 1) -> None:
        """Load all rows that landed after the watermark, split into equal time intervals."""
        backlog = self._backlog(delivery)
        landing_times = union_all(df.select("landed_at") for df in backlog.values())
        for cutoff in landing_time_boundaries(landing_times, increments):
            for table, df in backlog.items():
                self._load(table, df, cutoff, delivery.typed, run)

    def load_until(self, until: datetime, delivery: Delivery, run: Run) -> None:
        """Load rows that landed after the watermark and up to `until`. A replay is a no-op."""
        for table, df in self._backlog(delivery).items():
            self._load(table, df, until, delivery.typed, run)

    def _backlog(self, delivery: Delivery) -> dict[Table, DataFrame]:
        backlog = {}
        for table in self.tables:
            self._resume(table)
            backlog[table] = cast_to_schema(
                delivery.landed_after(table, self.loaded_until(table)), table
            )
            self.lake.admit_columns(table, backlog[table].columns)
        return backlog

    def _resume(self, table: Table) -> None:
        """Initialize incremental state for a new table, or recover an interrupted increment."""
        if not self.lake.takes_increments(table):
            if any(
                list_names(self.lake.spark, zone.path) for zone in self._zones(table)
            ):
                raise ValueError(
                    f"This lake holds {table.name} that no increment has loaded."
                )
            make_folder(self.lake.spark, self.lake.increment_state(table))
        self._journal(table).recover(partial(self._publish, table, resumed=True))

    def _load(
        self,
        table: Table,
        backlog: DataFrame,
        until: datetime,
        masters: TableProvider,
        run: Run,
    ) -> None:
        landed = filter_by_landing_time(backlog, self.loaded_until(table), until)
        if landed.isEmpty():
            return
        batch = with_audit_columns(landed, table, run)
        if table is INVENTORY:
            checked = validation.check_without_uniqueness(batch, table, masters)
            duplicate_keys = self._repeats(batch)
            update_failures = partial(
                _flag_duplicate_keys, _with_key(duplicate_keys).select("_key")
            )
            rewrite_months = self._months(table, with_month(duplicate_keys, table))
        elif table is SHIPMENTS:
            order_ids = self._curated_order_ids(batch)
            checked = validation.check(
                batch, table, lambda t: order_ids if t is ORDERS else masters(t)
            )
            update_failures = partial(_clear_unknown_order_failures, order_ids)
            matched = skew_aware_join(
                self._waiting_shipments(), order_ids, ORDERS.key, "left_semi"
            )
            zone_flags = ("false AS in_curated", "true AS in_quarantine")
            rewrite_months = self._months(
                table, matched.selectExpr(*table.month_columns, *zone_flags)
            )
        else:
            checked = validation.check(batch, table, masters)
            update_failures = None
            rewrite_months = [[], []]

        for zone, months in zip(self._zones(table), rewrite_months, strict=True):
            stored = validation.with_failures(zone.read_partitions(months), table)
            checked = checked.unionByName(stored, allowMissingColumns=True)
        result = with_quarantine_columns(
            update_failures(checked) if update_failures else checked, table, run
        ).drop("failures")
        label = json.dumps(
            [until.astimezone(UTC).strftime(_WATERMARK_FORMAT), *rewrite_months]
        )
        routed = self._routed(table, result, rewrite_months)
        publish = partial(self._publish, table)
        self._journal(table).commit(routed, label, publish, parted_by=["_route"])
        log.info(
            "Run %s loaded %s up to %s, rewriting %s",
            run.id,
            table.name,
            until,
            rewrite_months,
        )

    def _repeats(self, batch: DataFrame) -> DataFrame:
        """Return the batch's inventory keys that are duplicated within it or already stored.

        `in_curated` and `in_quarantine` mark zones with a stored row not yet flagged as duplicate.
        """
        curated, quarantine = self._zones(INVENTORY)
        daily_counts = (
            batch.groupBy("event_date", curated.partition_name()).count().collect()
        )
        dates_sql = (
            ", ".join(f"DATE'{day}'" for day, _month, _count in daily_counts if day)
            or "NULL"
        )
        months = {month for _day, month, _count in daily_counts}
        stored = union_all(
            zone.read_partitions(months).select(*INVENTORY.key, "failure_reason")
            for zone in (curated, quarantine)
        )
        candidates = stored.filter(f"event_date IS NULL OR event_date IN ({dates_sql})")
        already_flagged = validation.reason_contains_rule_sql(DUPLICATE_KEY)
        keys = aggregate_high_cardinality(
            batch.selectExpr(
                *INVENTORY.key, "string(NULL) AS failure_reason"
            ).unionByName(candidates),
            INVENTORY.key,
            num_partitions_for(
                self.lake.spark,
                sum(count for *_, count in daily_counts) + candidates.count(),
            ),
            is_repeated="count(*) > greatest(count(failure_reason), 1)",
            in_curated="any(failure_reason = '')",
            in_quarantine=f"any(if(failure_reason <> '', NOT {already_flagged}, false))",
        )
        return materialize(keys.filter("is_repeated").drop("is_repeated"))

    def _months(self, table: Table, changed: DataFrame) -> list[list[str]]:
        """Return the month partitions whose validation results change, as [curated, quarantine]."""
        month = self.lake.curated(table).partition_name()
        zone_months = (
            when(col(flag), month) for flag in ("in_curated", "in_quarantine")
        )
        return [
            sorted(months)
            for months in changed.agg(*map(collect_set, zone_months)).first()
        ]

    def _waiting_shipments(self) -> DataFrame:
        return (
            self.lake.quarantine(SHIPMENTS)
            .read()
            .filter(validation.reason_contains_rule_sql(KNOWN_ORDER))
        )

    def _curated_order_ids(self, batch: DataFrame) -> DataFrame:
        """Return the curated order ids referenced by new shipments or those awaiting an order."""
        referenced_ids = (
            batch.select("po_id")
            .union(self._waiting_shipments().select("po_id"))
            .distinct()
        )
        curated = self.lake.curated(ORDERS).read().select("po_id")
        return materialize(
            skew_aware_join(
                curated, materialize(referenced_ids), ORDERS.key, "left_semi"
            ).distinct()
        )

    def _routed(
        self, table: Table, df: DataFrame, rewrite_months: list[list[str]]
    ) -> DataFrame:
        """Add `_route`: each row's target zone and write mode (append or partition rewrite)."""
        curated_route, quarantine_route = (
            when(zone.in_partitions(months), f"{name}_rewritten").otherwise(
                f"{name}_added"
            )
            for zone, name, months in zip(
                self._zones(table), _ZONES, rewrite_months, strict=True
            )
        )
        route = when(col("failure_reason") == "", curated_route).otherwise(
            quarantine_route
        )
        return df if "_route" in df.columns else df.withColumn("_route", route)

    def _publish(
        self, table: Table, df: DataFrame, label: str, resumed: bool = False
    ) -> None:
        watermark, *rewrite_months = json.loads(label)
        routed = self._routed(table, df, rewrite_months)

        def write_zone(zone: StoredTable, name: str, months: list[str]) -> None:
            to_append, to_rewrite = (
                routed.filter(f"_route = '{name}_{mode}'").select(*zone.columns)
                for mode in ("added", "rewritten")
            )
            # A shuffle is only worthwhile when it compacts a small output into a few files.
            is_bulk = name == "curated" and not fits_single_task(df)
            if resumed:
                # An identical stored row, including its landing time, came from this increment.
                to_append = to_append.exceptAll(
                    zone.read_partitions(zone.partitions_of(to_append))
                )
            zone.append(to_append, arranged=is_bulk and not resumed)
            if months:
                zone.rewrite_partitions(months, to_rewrite, arranged=is_bulk)

        zones = zip(self._zones(table), _ZONES, rewrite_months, strict=True)
        run_concurrently(
            self.lake.spark, [partial(write_zone, *zone) for zone in zones]
        )
        write_text_file(
            self.lake.spark,
            child(self.lake.increment_state(table), "marks", watermark),
            "",
        )

    def _zones(self, table: Table) -> tuple[StoredTable, StoredTable]:
        return self.lake.curated(table), self.lake.quarantine(table)

    def _journal(self, table: Table) -> Journal:
        return Journal(
            self.lake.spark, child(self.lake.increment_state(table), "journal")
        )


def _with_key(inventory: DataFrame) -> DataFrame:
    """Add `_key`, a null-safe join key: nulls compare equal inside a struct."""
    return inventory.withColumn("_key", struct(*INVENTORY.key))


def _flag_duplicate_keys(repeated_keys: DataFrame, checked: DataFrame) -> DataFrame:
    joined = skew_aware_join(
        _with_key(checked), repeated_keys.selectExpr("*", "true AS _met"), ["_key"]
    )
    return validation.add_failure(joined, INVENTORY, DUPLICATE_KEY, "_met").drop(
        "_key", "_met"
    )


def _clear_unknown_order_failures(
    order_ids: DataFrame, checked: DataFrame
) -> DataFrame:
    joined = skew_aware_join(
        checked, order_ids.selectExpr("*", "true AS _met"), ORDERS.key
    )
    return validation.clear_failure(joined, SHIPMENTS, KNOWN_ORDER, "_met").drop("_met")
