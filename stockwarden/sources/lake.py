"""The lake's curated, quarantine and quality zones and their tables."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from stockwarden.sources.files import (
    child,
    exists,
    qualify_path,
    read_text_file,
    write_text_file,
)
from stockwarden.sources.schemas import (
    INVENTORY,
    MASTERS,
    QUARANTINE_COLUMNS,
    RULE_RESULT_COLUMNS,
    AUDIT_COLUMNS,
    TABLE_SCORE_COLUMNS,
    Columns,
    Table,
)
from stockwarden.sources.stored import StoredTable


@dataclass(frozen=True)
class Lake:
    """Storage locations for curated rows, quarantined rows and data quality results."""

    spark: SparkSession
    curated_path: str
    quarantine_path: str
    results_path: str

    def __post_init__(self) -> None:
        zones = (self.curated_path, self.quarantine_path, self.results_path)
        if len({qualify_path(self.spark, path) for path in zones}) < len(zones):
            raise ValueError(f"Each zone needs a folder of its own, unlike in {zones}.")

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Self:
        """Return a lake with `curated`, `quarantine` and `quality` zones under `root`."""
        return cls(
            spark,
            child(root, "curated"),
            child(root, "quarantine"),
            child(root, "quality"),
        )

    def curated(self, table: Table) -> StoredTable:
        """Return a curated table: master data as delivered, or valid facts partitioned by month."""
        path = child(self.curated_path, table.name)
        metadata_columns = {} if table in MASTERS else AUDIT_COLUMNS
        return self._stored(table, path, metadata_columns, table.month_columns)

    def quarantine(self, table: Table, name: str | None = None) -> StoredTable:
        """Return a fact table's quarantine table, stored under `name` or the table's own name.

        By default it is unpartitioned and holds only the latest delivery's invalid rows. Only
        incrementally loaded tables are partitioned by month, since their invalid rows accumulate.
        """
        partition_columns = (
            table.month_columns if name is None and self.takes_increments(table) else ()
        )
        path = child(self.quarantine_path, name or table.name)
        return self._stored(
            table, path, AUDIT_COLUMNS | QUARANTINE_COLUMNS, partition_columns
        )

    def admit_columns(self, table: Table, incoming_columns: Iterable[str]) -> None:
        """Evolve the stored schema by adding undeclared incoming columns as strings."""
        extra_columns = self._extra_columns(table)
        if new_columns := [
            name
            for name in incoming_columns
            if name not in (*table.typed_columns, *extra_columns)
        ]:
            write_text_file(
                self.spark,
                self._columns_note(table),
                "\n".join([*extra_columns, *new_columns]),
            )

    def takes_increments(self, table: Table) -> bool:
        """Return whether a table uses incremental loads rather than full loads."""
        return exists(self.spark, self.increment_state(table))

    def increment_state(self, table: Table) -> str:
        """Return the folder for the watermarks and journal of a table's incremental load."""
        return self.state_folder(
            f"incremental_{'inventory' if table is INVENTORY else table.name}"
        )

    @property
    def rule_results(self) -> StoredTable:
        """Rule results of the latest load, one row per rule."""
        path = child(self.results_path, "rule_results")
        return StoredTable(self.spark, path, RULE_RESULT_COLUMNS)

    @property
    def table_scores(self) -> StoredTable:
        """Quality scores of the latest load, one row per fact table."""
        path = child(self.results_path, "table_scores")
        return StoredTable(self.spark, path, TABLE_SCORE_COLUMNS)

    @property
    def rule_history(self) -> StoredTable:
        """Rule results of all recorded loads, partitioned by a hash of the run id."""
        path = child(self.results_path, "rule_history")
        columns = RULE_RESULT_COLUMNS | {"run_bucket": "int"}
        return StoredTable(self.spark, path, columns, ("run_bucket",))

    def state_folder(self, job: str) -> str:
        """Return the folder for the state that a job needs to resume."""
        return child(self.results_path, "state", job)

    def _stored(
        self,
        table: Table,
        path: str,
        metadata_columns: Columns,
        partition_columns: tuple,
    ) -> StoredTable:
        extra_columns = self._extra_columns(table)
        columns = (
            table.typed_columns
            | dict.fromkeys(extra_columns, "string")
            | metadata_columns
        )
        month_columns = dict.fromkeys(table.month_columns, "int")
        return StoredTable(
            self.spark, path, columns | month_columns, partition_columns, extra_columns
        )

    def _extra_columns(self, table: Table) -> tuple[str, ...]:
        return tuple(read_text_file(self.spark, self._columns_note(table)).split())

    def _columns_note(self, table: Table) -> str:
        return child(self.state_folder("extra_columns"), table.name)
