"""An incremental index of line hashes, stored as levels of sorted runs like an LSM tree.

Each run is a Parquet table bucketed and sorted by `line_hash`. It records how many documents
contain each line (`documents`) and the largest id among them (`keeper`). All runs use the same
bucketing, so a batch can be sort-merge joined against them without shuffling any run.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stockwarden.llm.documents import get_shuffle_partitions
from stockwarden.sources.files import (
    child,
    list_names,
    qualify_path,
    read_text_file,
    rename,
    write_text_file,
)

MIN_DOCUMENTS = 5
MIN_LENGTH = 40
RUNS_PER_LEVEL = 3

_ENTRY_SCHEMA = "line_hash binary, documents long, keeper long"


@dataclass(frozen=True)
class Manifest:
    """Index metadata: settings, ingested batch ids and the run folders of each level."""

    min_documents: int
    min_length: int
    buckets: int
    version: int = 0
    batches: list[str] = field(default_factory=list)
    levels: list[list[str]] = field(default_factory=lambda: [[]])


class LineIndex:
    """A line hash index, opened or created in `folder`. Concurrent writers are not supported.

    Runs are immutable and become visible only when a new manifest references them, so an
    interrupted job leaves the index unchanged. An index must be reopened with the thresholds it
    was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = MIN_DOCUMENTS,
        min_length: int = MIN_LENGTH,
        runs_per_level: int = RUNS_PER_LEVEL,
    ):
        if runs_per_level < 2:
            raise ValueError("A level must hold at least two runs.")
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.runs_per_level = runs_per_level
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        initial_manifest = Manifest(
            min_documents, min_length, min(get_shuffle_partitions(spark), max_buckets)
        )
        self.manifest = self._latest_manifest() or initial_manifest
        if (self.manifest.min_documents, self.manifest.min_length) != (
            min_documents,
            min_length,
        ):
            raise ValueError(
                f"The index in {folder} was started with other thresholds."
            )

    def add(self, batch_id: str, line_hashes_df: DataFrame) -> None:
        """Ingest a batch with one (`doc_id`, `line_hash`) row per distinct line of each document.

        Lines that are already common in a run, with an equal or larger `keeper`, cannot affect the
        result and are filtered out. A batch id that has already been ingested is skipped.
        """
        if batch_id in self.manifest.batches:
            return
        counts_df = line_hashes_df.groupBy("line_hash").agg(
            count("*").alias("documents"), F.max("doc_id").alias("keeper")
        )
        updates_df = reduce(
            self._unsettled, map(self._read, self._runs()), self._bucketed(counts_df)
        )
        first_level, *older_levels = self.manifest.levels
        levels = self._compacted(
            [[*first_level, self._write(updates_df)], *older_levels]
        )
        self._commit(batches=[*self.manifest.batches, batch_id], levels=levels)

    def common_lines(self) -> DataFrame:
        """Return `line_hash` and `keeper` for lines found in at least `min_documents` documents."""
        return self._common(self._merged(self._runs())).select("line_hash", "keeper")

    def retired_runs(self) -> list[str]:
        """List folders orphaned by compaction or interrupted jobs, for the caller to delete."""
        names = set(list_names(self.spark, child(self.folder, "runs"))) - set(
            self._runs()
        )
        return [child(self.folder, "runs", name) for name in sorted(names)]

    def _common(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.filter(col("documents") >= self.manifest.min_documents)

    def _unsettled(self, entries_df: DataFrame, run_df: DataFrame) -> DataFrame:
        common_df = self._common(run_df).selectExpr(
            "line_hash AS known_hash", "keeper AS known_keeper"
        )
        is_redundant = (
            "line_hash = known_hash AND (keeper IS NULL OR keeper <= known_keeper)"
        )
        return entries_df.join(common_df.hint("merge"), expr(is_redundant), "left_anti")

    def _compacted(self, levels: list[list[str]]) -> list[list[str]]:
        """Compact a full level into one run of the next level, cascading if that fills up too."""
        first_level, *older_levels = levels
        if len(first_level) < self.runs_per_level:
            return levels
        merged_run = self._write(self._merged(first_level))
        next_level, *remaining_levels = older_levels or [[]]
        return [[], *self._compacted([[*next_level, merged_run], *remaining_levels])]

    def _merged(self, runs: list[str]) -> DataFrame:
        # Read as plain files: Spark 4.1 plans a union of bucketed scans as bucketed but does not
        # execute it that way, which would leave a line's entries in different partitions.
        folders = [child(self.folder, "runs", run) for run in runs]
        entries_df = self._bucketed(
            self.spark.read.schema(_ENTRY_SCHEMA).parquet(*folders)
        )
        return entries_df.groupBy("line_hash").agg(
            F.sum("documents").alias("documents"), F.max("keeper").alias("keeper")
        )

    def _bucketed(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.repartition(self.manifest.buckets, "line_hash")

    def _runs(self) -> list[str]:
        return [run for level in self.manifest.levels for run in level]

    def _write(self, entries_df: DataFrame) -> str:
        """Write a run through a short-lived table, since Spark only buckets catalog tables."""
        run = f"run_{uuid.uuid4().hex}"
        writer = entries_df.write.bucketBy(self.manifest.buckets, "line_hash").sortBy(
            "line_hash"
        )
        writer.saveAsTable(run, format="parquet", path=child(self.folder, "runs", run))
        self.spark.sql(f"DROP TABLE {run}")
        return run

    def _read(self, run: str) -> DataFrame:
        table = f"run_{uuid.uuid4().hex}"
        location = json.dumps(child(self.folder, "runs", run), ensure_ascii=False)
        self.spark.sql(
            f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
            f"SORTED BY (line_hash) INTO {self.manifest.buckets} BUCKETS LOCATION {location}"
        )
        entries_df = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return entries_df

    def _latest_manifest(self) -> Manifest | None:
        folder = child(self.folder, "manifests")
        names = [
            name for name in list_names(self.spark, folder) if name.endswith(".json")
        ]
        if not names:
            return None
        return Manifest(
            **json.loads(read_text_file(self.spark, child(folder, max(names))))
        )

    def _commit(self, **changes: list) -> None:
        manifest = replace(self.manifest, version=self.manifest.version + 1, **changes)
        temp_path = child(self.folder, "manifests", f"{uuid.uuid4().hex}.draft")
        write_text_file(self.spark, temp_path, json.dumps(asdict(manifest)))
        rename(
            self.spark,
            temp_path,
            child(self.folder, "manifests", f"{manifest.version:012}.json"),
        )
        self.manifest = manifest
