"""Streaming ingestion jobs: routing, deduplication and rule failure counts."""

from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from stockwarden.actions import cached, run_concurrently
from stockwarden.functions.days import LANDING_DATE, LANDING_LAG, utc_midnight
from stockwarden.functions.parsing import is_blank
from stockwarden.operators.rows import aggregate_by, union_all
from stockwarden.quality.results import status
from stockwarden.quality.routing import with_month
from stockwarden.quality.rules import DUPLICATE_KEY, RULES
from stockwarden.quality.validation import (
    FAILED,
    PASSED,
    fails_rule_sql,
    with_failure_reason,
)
from stockwarden.sources.feeds import create_empty_df
from stockwarden.sources.files import child, list_names, read_text_file, write_text_file
from stockwarden.sources.schemas import INVENTORY, to_ddl
from stockwarden.sources.stored import StoredTable
from stockwarden.streaming.job import StreamJob, add_counts, append_batch

_HAS_STORE_AND_PRODUCT = f"NOT {is_blank('store_id')} AND NOT {is_blank('product_id')}"


def landed_within(days: int) -> str:
    """Return a SQL predicate for reports that landed 0 to `days` days after their event date."""
    return f"coalesce({LANDING_LAG} BETWEEN 0 AND {days}, false)"


def with_day_watermark(reports_df: DataFrame, days: int) -> DataFrame:
    """Filter reports by `landed_within(days)` and set a watermark on `day_start`.

    No accepted report is dated after its landing date, so the watermark never passes a report that
    could still be accepted. The delay has an extra day for files that land slightly out of order.
    """
    on_time_df = reports_df.filter(landed_within(days))
    timestamped_df = on_time_df.selectExpr(
        "*", f"{utc_midnight('event_date')} AS day_start"
    )
    return timestamped_df.withWatermark("day_start", f"{days + 2} days")


class Routing(StreamJob):
    """Validates incoming stock reports and appends each to the curated or quarantine table."""

    _COLUMNS = INVENTORY.typed_columns | {
        "failure_reason": "string",
        "year": "int",
        "month": "int",
    }

    @property
    def curated(self) -> StoredTable:
        """Valid reports, partitioned by month and batch."""
        return self._table("curated", self._COLUMNS, "year", "month", "batch_id")

    @property
    def quarantine(self) -> StoredTable:
        """Invalid reports with their failure reasons."""
        return self._table("quarantine", self._COLUMNS, "batch_id")

    def writers(self) -> list[DataStreamWriter]:
        return [
            self._batch_sink(
                "routing", self._arriving(INVENTORY), "append", self._route
            )
        ]

    def _route(self, df: DataFrame, batch_id: int) -> None:
        checked_df = with_month(
            with_failure_reason(self._check_reports(df), INVENTORY), INVENTORY
        )
        writes = [
            partial(append_batch, self.curated, checked_df.filter(PASSED), batch_id),
            partial(append_batch, self.quarantine, checked_df.filter(FAILED), batch_id),
        ]
        run_concurrently(df.sparkSession, writes)

    def result(self) -> DataFrame:
        """Return report counts by zone, month and failure reason."""
        reports_df = union_all(
            table.read().selectExpr(
                f"'{zone}' AS zone", "year", "month", "failure_reason"
            )
            for zone, table in (
                ("curated", self.curated),
                ("quarantine", self.quarantine),
            )
        )
        return aggregate_by(reports_df, reports_df.columns, row_count="count(*)")


class Deduplication(StreamJob):
    """Drops exact duplicates of stock reports so that resends do not fail the duplicate key rule.

    The state holds one row per open event date, identifying the first batch that contained it. Each
    batch is deduplicated against the reports stored since then, for its own event dates only. Once
    the watermark passes a date, its state is evicted and its reports are never compared again.
    """

    RESEND_DAYS = 14

    # Broadcast limit. With more late reports, all stored reports for their dates are shuffled.
    MAX_SIEVE_ROWS = 2_000_000

    @property
    def first_copies(self) -> StoredTable:
        """The first occurrence of each accepted report."""
        return self._table("first_copies", INVENTORY.columns, "batch_id")

    @property
    def set_aside(self) -> StoredTable:
        """Reports rejected for a missing date or ID, or for landing too early or too late.

        Also includes reports from out-of-order files whose event dates were behind the watermark.
        """
        return self._table("set_aside", INVENTORY.typed_columns, "batch_id")

    def writers(self) -> list[DataStreamWriter]:
        reports_df = self._arriving(INVENTORY)
        accepted_df = with_day_watermark(
            reports_df.filter(_HAS_STORE_AND_PRODUCT), self.RESEND_DAYS
        )
        # current_timestamp() is constant within a micro-batch, and unchanged if it is replayed.
        dates_df = aggregate_by(
            accepted_df.selectExpr(
                "*", "unix_micros(current_timestamp()) AS batch_time"
            ),
            ["event_date", "day_start"],
            opened_at="first(batch_time)",
        )
        combined_df = reports_df.unionByName(
            dates_df.drop("day_start"), allowMissingColumns=True
        )
        return [self._batch_sink("first_copies", combined_df, "update", self._store)]

    def _state_settings(self) -> dict[str, object]:
        """Use a single in-memory state store, since the state is only one row per open date."""
        return {"spark.sql.shuffle.partitions": 1}

    def _store(self, df: DataFrame, batch_id: int) -> None:
        is_late = self._is_overtaken(
            "first_copies", batch_id, utc_midnight("event_date")
        )
        is_accepted = f"{_HAS_STORE_AND_PRODUCT} AND {landed_within(self.RESEND_DAYS)} AND NOT ({is_late})"
        with cached(df.selectExpr("*", f"{is_accepted} AS is_kept")) as batch_df:
            date_stats_df = aggregate_by(
                batch_df.filter("is_kept OR opened_at IS NOT NULL"),
                ["event_date"],
                opened_at="max(opened_at)",
                reports="count_if(is_kept)",
            )
            accepted_df = batch_df.filter("is_kept")
            rejected_df = batch_df.filter("NOT is_kept AND opened_at IS NULL")
            existing_df = self._earlier_copies(
                accepted_df, date_stats_df.filter("reports > 0").collect(), batch_id
            )
            # The union runs in the session of its first input, which has many shuffle partitions.
            combined_df = union_all(
                input_df.selectExpr(*INVENTORY.columns, f"{is_new} AS is_new")
                for input_df, is_new in ((existing_df, False), (accepted_df, True))
            )
            # Partial aggregation collapses large numbers of duplicates before the shuffle.
            new_df = aggregate_by(
                combined_df, INVENTORY.columns, is_new="every(is_new)"
            ).filter("is_new")
            writes = ((self.first_copies, new_df), (self.set_aside, rejected_df))
            run_concurrently(
                self.spark,
                [partial(append_batch, *write, batch_id) for write in writes],
            )

    def _earlier_copies(
        self, df: DataFrame, date_stats: list[Row], batch_id: int
    ) -> DataFrame:
        """Return reports from earlier batches that `df` may duplicate on the given event dates."""
        batch_times = {row.opened_at for row in date_stats}
        first_batch_ids = {
            time: self._batch_begun_at(time, batch_id) for time in batch_times
        }
        seen_dates = [
            row for row in date_stats if first_batch_ids[row.opened_at] < batch_id
        ]
        partitions = {
            f"batch_id={n}"
            for n in range(min(first_batch_ids.values(), default=batch_id), batch_id)
        }
        path = self.first_copies.path
        folders = [
            child(path, name)
            for name in list_names(self.spark, path)
            if name in partitions
        ]
        if not folders:
            return create_empty_df(self.spark, INVENTORY.columns)

        date_literals = ", ".join(f"DATE'{row.event_date}'" for row in seen_dates)
        reader = self.spark.read.schema(to_ddl(INVENTORY.columns)).option(
            "basePath", path
        )
        existing_df = reader.parquet(*folders).filter(
            f"event_date IN ({date_literals})"
        )
        if sum(row.reports for row in seen_dates) > self.MAX_SIEVE_ROWS:
            return existing_df
        key_hash = xxhash64(*INVENTORY.key).alias("key_hash")
        late_keys_df = df.filter(f"event_date IN ({date_literals})").select(key_hash)
        return existing_df.select("*", key_hash).join(
            broadcast(late_keys_df), "key_hash", "left_semi"
        )

    def _batch_begun_at(self, batch_time: int, batch_id: int) -> int:
        """Return the batch ID recorded for `batch_time`, recording `batch_id` if there is none."""
        marker_path = child(self.checkpoint, "batch_numbers", str(batch_time))
        if recorded_id := read_text_file(self.spark, marker_path):
            return int(recorded_id)
        write_text_file(self.spark, marker_path, str(batch_id))
        return batch_id

    def result(self) -> DataFrame:
        """Return the accepted reports, deduplicated."""
        return self.first_copies.read().drop("batch_id")


class RuleFailureCounts(StreamJob):
    """Counts failing reports per rule and landing date. The output table is the only state."""

    _COLUMNS = {
        "landing_date": "date",
        "rule_name": "string",
        "severity": "string",
        "checked_rows": "bigint",
        "failed_row_count": "bigint",
        "status": "string",
    }

    @property
    def counts(self) -> StoredTable:
        """One row per landing date and rule."""
        return self._table("rule_failures", self._COLUMNS | {"last_batch": "bigint"})

    def writers(self) -> list[DataStreamWriter]:
        return [
            self._batch_sink(
                "rule_failures", self._arriving(INVENTORY), "append", self._count
            )
        ]

    def _count(self, df: DataFrame, batch_id: int) -> None:
        rule_structs = ", ".join(
            f"struct('{rule.name}' AS rule_name, '{rule.severity}' AS severity,"
            f" count_if({fails_rule_sql(INVENTORY, rule)}) AS failed_row_count)"
            for rule in RULES[INVENTORY]
            if rule != DUPLICATE_KEY
        )
        daily_df = aggregate_by(
            self._check_reports(df).selectExpr(
                f"{LANDING_DATE} AS landing_date", "failures"
            ),
            ["landing_date"],
            checked_rows="count(*)",
            rules=f"array({rule_structs})",
        )
        rule_counts_df = daily_df.selectExpr(
            "landing_date", "checked_rows", "inline(rules)"
        )
        keys = ["landing_date", "rule_name", "severity"]
        add_counts(
            self.counts, rule_counts_df, keys, batch_id, status("failed_row_count > 0")
        )

    def result(self) -> DataFrame:
        """Return checked and failed row counts per landing date and rule."""
        return self.counts.read().select(*self._COLUMNS)
