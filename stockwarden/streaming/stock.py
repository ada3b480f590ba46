"""Streaming jobs that incrementally maintain the stockout rate and current stock tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stockwarden.actions import run_concurrently
from stockwarden.functions.days import LANDING_LAG
from stockwarden.operators.rows import max_row_per_key, aggregate_by, union_all
from stockwarden.quality.routing import with_month
from stockwarden.quality.validation import PASSED
from stockwarden.sources.masters import reorder_terms
from stockwarden.sources.schemas import INVENTORY, STORE_PRODUCT_KEY, PRODUCTS
from stockwarden.sources.stored import StoredTable
from stockwarden.streaming.intake import landed_within
from stockwarden.streaming.job import StreamJob, add_counts, append_batch


class DailyStockouts(StreamJob):
    """Maintains daily stockout rates per store by adding each batch's counts to the stored totals.

    The query is stateless, so files may arrive in any order. A date accepts updates only for
    `LATE_DAYS`, and a month partition is never read again once all its dates are final.
    """

    LATE_DAYS = 7

    _COLUMNS = {
        "event_date": "date",
        "store_id": "string",
        "total_records": "bigint",
        "stockout_records": "bigint",
        "stockout_rate": "double",
    }

    @property
    def rates(self) -> StoredTable:
        """One row per event date and store, partitioned by month."""
        columns = self._COLUMNS | {"last_batch": "bigint"}
        return self._table("daily_stockouts", columns, "year", "month")

    @property
    def untimely(self) -> StoredTable:
        """Reports that landed too late or before their event date."""
        return self._table("untimely", INVENTORY.typed_columns, "batch_id")

    def writers(self) -> list[DataStreamWriter]:
        reports_df = self._arriving(INVENTORY)
        return [self._batch_sink("daily_stockouts", reports_df, "append", self._count)]

    def _count(self, reports: DataFrame, batch_id: int) -> None:
        is_on_time = landed_within(self.LATE_DAYS)
        keys = ["year", "month", "event_date", "store_id"]
        counts_df = aggregate_by(
            with_month(
                self._check_reports(reports.filter(is_on_time)).filter(PASSED),
                INVENTORY,
            ),
            keys,
            total_records="count(*)",
            stockout_records="count_if(stockout_flag)",
        )
        rate_expr = "stockout_records / total_records AS stockout_rate"
        out_of_window_df = reports.filter(
            f"event_date IS NOT NULL AND NOT {is_on_time}"
        )
        writes = [
            partial(add_counts, self.rates, counts_df, keys, batch_id, rate_expr),
            partial(append_batch, self.untimely, out_of_window_df, batch_id),
        ]
        run_concurrently(reports.sparkSession, writes)

    def result(self) -> DataFrame:
        """Return the stockout rate per event date and store."""
        return self.rates.read().select(*self._COLUMNS)


@dataclass(frozen=True)
class CurrentStock(StreamJob):
    """Maintains the latest valid report per store and product, with a reorder flag.

    Each batch writes only its own latest reports to one of `compact_every` delta slots. The batch
    that fills the last slot compacts them into a base table with `buckets` hash partitions. Base
    and deltas are merged on read by taking the latest report per key, so stale slots, replayed
    batches and late reports are safe. Both settings define the storage layout and must not change.
    """

    compact_every: int = 24
    buckets: int = 16

    _COLUMNS = INVENTORY.typed_columns | {
        "reorder_level": "double",
        "needs_reorder": "boolean",
    }

    @property
    def stock(self) -> StoredTable:
        """The base table: one report per store and product, as of the last compaction."""
        return self._table("current_stock", self._COLUMNS, "bucket")

    @property
    def recent(self) -> StoredTable:
        """The delta slots: the latest report per store and product from each recent batch."""
        return self._table("recent_stock", self._COLUMNS, "slot")

    def writers(self) -> list[DataStreamWriter]:
        return [
            self._batch_sink(
                "current_stock", self._arriving(INVENTORY), "append", self._store
            )
        ]

    def _store(self, reports: DataFrame, batch_id: int) -> None:
        valid_df = self._check_reports(reports).filter(
            f"{PASSED} AND inventory_on_hand IS NOT NULL AND {LANDING_LAG} >= 0"
        )
        slot = batch_id % self.compact_every
        terms_df = reorder_terms(self.masters(PRODUCTS))
        derived_exprs = [
            "inventory_on_hand <= reorder_level AS needs_reorder",
            f"{slot} AS slot",
        ]
        latest_df = (
            _get_latest_reports(valid_df)
            .join(terms_df, "product_id", "left")
            .selectExpr("*", *derived_exprs)
        )
        self.recent.replace_partitions(latest_df, arranged=True)
        if slot == self.compact_every - 1:
            bucket_expr = (
                f"int(pmod(xxhash64(store_id, product_id), {self.buckets})) AS bucket"
            )
            self.stock.merge(
                self.recent.read().selectExpr(*self._COLUMNS, bucket_expr),
                _get_latest_reports,
            )

    def result(self) -> DataFrame:
        """Return the latest stock and reorder level per store and product."""
        dfs = (
            table.read().select(*self._COLUMNS) for table in (self.stock, self.recent)
        )
        stock_columns = [
            "inventory_on_hand",
            "available_stock",
            "reorder_level",
            "needs_reorder",
        ]
        return _get_latest_reports(*dfs).select(
            *STORE_PRODUCT_KEY, "event_date", *stock_columns
        )


def _get_latest_reports(*reports: DataFrame) -> DataFrame:
    return max_row_per_key(
        union_all(reports), STORE_PRODUCT_KEY, first_by=["event_date", "landed_at"]
    )
