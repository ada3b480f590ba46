"""Base class and helpers for streaming jobs: folder layout, exactly-once sinks and triggers."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockwarden.operators.rows import aggregate_by
from stockwarden.quality import validation
from stockwarden.sources.feeds import cast_to_schema
from stockwarden.sources.files import child, list_names, make_folder, read_text_file
from stockwarden.sources.schemas import INVENTORY, Columns, Table, TableProvider, to_ddl
from stockwarden.sources.stored import StoredTable

_DISK_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_FLUSH_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"
_POLL_SECONDS = 1
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob(ABC):
    """A job that streams the `<table>.parquet` folders in `landing` into tables in `output`.

    It can be stopped at any time and restarted from the same `checkpoint` without data loss or
    duplicates. `masters` provides the master tables, and `files_per_batch` limits the batch size.
    """

    spark: SparkSession
    landing: str
    output: str
    checkpoint: str
    masters: TableProvider
    files_per_batch: int | None = None

    feeds: ClassVar[tuple[Table, ...]] = (INVENTORY,)

    @abstractmethod
    def writers(self) -> list[DataStreamWriter]:
        """Build the job's stream writers without starting them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def run_every(self, interval: str) -> None:
        """Poll for new files at an interval such as `1 minute`, until stopped or a query fails."""
        self._run(flush=True, processingTime=interval)

    def run_available(self, flush: bool = False) -> None:
        """Resume from the checkpoint, process all files that have landed since, and stop.

        State expired by the last files is evicted in the next run, or in a final no-data
        micro-batch if `flush` is set.
        """
        self._run(flush, availableNow=True)

    def landing_folder(self, table: Table) -> str:
        """Return the path where a feed's new `*.parquet` files, or folders of them, land."""
        return child(self.landing, f"{table.name}.parquet")

    def _run(self, flush: bool, **trigger_options: object) -> None:
        for table in self.feeds:
            make_folder(self.spark, self.landing_folder(table))
        writers = self.writers()
        with ExitStack() as stack:
            running: list[StreamingQuery] = []
            with _session_settings(
                self.spark, self._state_settings() | {_FLUSH_SETTING: flush}
            ):
                for writer in writers:
                    running.append(writer.trigger(**trigger_options).start())
                    stack.callback(running[-1].stop)
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]

    def _state_settings(self) -> dict[str, object]:
        """Use one RocksDB state store per core, unless the session config overrides it."""
        defaults = {
            "spark.sql.shuffle.partitions": self.spark.sparkContext.defaultParallelism,
            "spark.sql.streaming.stateStore.providerClass": _DISK_STATE_STORE,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
        }
        return {
            name: self.spark.conf.get(name, None) or defaults[name] for name in defaults
        }

    def _follow(self, folder: str, columns: Columns) -> DataFrame:
        """Read a folder of Parquet files as a stream. The folder need not exist yet."""
        reader = self.spark.readStream.schema(to_ddl(columns))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(child(folder, "*.parquet"))

    def _arriving(self, table: Table) -> DataFrame:
        return cast_to_schema(
            self._follow(self.landing_folder(table), table.feed_columns), table
        )

    def _landed(self, table: Table) -> DataFrame:
        """Read the files currently in the landing folder as a typed, static DataFrame."""
        reader = self.spark.read.schema(to_ddl(table.feed_columns)).option(
            "recursiveFileLookup", True
        )
        return cast_to_schema(reader.parquet(self.landing_folder(table)), table)

    def _check_reports(self, batch_df: DataFrame) -> DataFrame:
        """Validate stock reports row by row, skipping uniqueness as a key may recur in the stream.

        Each batch is planned separately, so hot keys are detected in whichever batch they appear.
        """
        return validation.check_without_uniqueness(batch_df, INVENTORY, self.masters)

    def _watermark(self, query_name: str, batch_id: int) -> int:
        """Return the event time, in microseconds, up to which a batch's rows are dropped as late.

        Spark filters late rows using the watermark in the previous batch's offset log entry.
        """
        log_entry = read_text_file(
            self.spark, child(self.checkpoint, query_name, "offsets", str(batch_id - 1))
        )
        return (
            1000 * json.loads(log_entry.splitlines()[1])["batchWatermarkMs"]
            if log_entry
            else 0
        )

    def _is_overtaken(self, query_name: str, batch_id: int, instant: str) -> str:
        """Return a SQL predicate that is true when `instant` is at or before the `_watermark`."""
        return f"unix_micros({instant}) <= {self._watermark(query_name, batch_id)}"

    def _next_batch(self, query_name: str) -> int | None:
        """Return a stopped query's next batch ID, or None if it must first replay a batch."""
        last_planned, last_committed = (
            max(
                map(int, filter(str.isdigit, list_names(self.spark, folder))),
                default=-1,
            )
            for folder in (
                child(self.checkpoint, query_name, log)
                for log in ("offsets", "commits")
            )
        )
        return last_committed + 1 if last_planned == last_committed else None

    def _table(
        self, name: str, columns: Columns, *partition_columns: str
    ) -> StoredTable:
        columns = columns | dict.fromkeys(partition_columns, "int")
        return StoredTable(
            self.spark, child(self.output, name), columns, partition_columns
        )

    def _batch_sink(
        self,
        query_name: str,
        rows: DataFrame,
        mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> DataStreamWriter:
        """Build a `foreachBatch` sink. `write_batch` must be idempotent, as batches can replay."""
        writer = rows.writeStream.option(
            "checkpointLocation", child(self.checkpoint, query_name)
        )
        return writer.outputMode(mode).foreachBatch(write_batch)


@contextmanager
def _session_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Temporarily apply session settings while queries start, as each copies the config then."""
    with _QUERY_START_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def append_batch(table: StoredTable, rows: DataFrame, batch_id: int) -> None:
    """Append a batch to a table partitioned by `batch_id`. A replay overwrites its own partitions.

    Rows in a batch mostly belong to the same month, so they are written without a shuffle.
    """
    table.replace_partitions(rows.withColumn("batch_id", lit(batch_id)), arranged=True)


def add_counts(
    table: StoredTable,
    counts: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    *derived: str,
) -> None:
    """Add a batch's counts, one row per key, to a table's totals and recompute `derived` columns.

    Each stored row records the `last_batch` that it includes, which makes replays idempotent.
    """
    sum_exprs = {name: f"sum({name})" for name in counts.columns if name not in keys}

    def merge_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unapplied_df = updates_df.join(
            existing_df.filter(f"last_batch >= {batch_id}"), list(keys), "left_anti"
        )
        combined_df = existing_df.select(*updates_df.columns).unionByName(unapplied_df)
        return aggregate_by(
            combined_df, keys, **sum_exprs, last_batch="max(last_batch)"
        ).selectExpr("*", *derived)

    table.merge(counts.selectExpr("*", f"{batch_id}L AS last_batch"), merge_counts)
