"""Write-ahead journal for Parquet tables that are rewritten from their own rows.

Spark overwrites a folder by deleting it and moving the new one in, so a crash in between would
lose rows that cannot be rebuilt from the inputs. Each change is therefore staged in full outside
the table before it is published, and an interrupted publish is replayed from the staged copy.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockwarden.actions import unsorted_writes
from stockwarden.sources.files import child, read_text_file, write_text_file

Publisher = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Journal:
    """Stores a single writer's latest change, with a label that is passed to the publisher."""

    spark: SparkSession
    folder: str

    def recover(self, publish: Publisher) -> None:
        """Replay the pending change from an interrupted publish, if there is one."""
        if label := read_text_file(self.spark, self._pending_note):
            self._publish(self.spark.read.parquet(self._rows_folder), label, publish)

    def commit(
        self,
        df: DataFrame,
        label: str,
        publish: Publisher,
        validate: Callable[[DataFrame], None] | None = None,
        parted_by: Sequence[str] = (),
    ) -> None:
        """Stage `df`, then publish the staged copy. Call `recover` before reading the table.

        If `validate` raises on the staged copy, that copy is never published. The copy is
        partitioned by the `parted_by` columns so that the publisher can prune partitions.
        """
        with unsorted_writes(df.sparkSession):
            df.write.mode("overwrite").partitionBy(*parted_by).parquet(
                self._rows_folder
            )
        staged_df = self.spark.read.schema(df.schema).parquet(self._rows_folder)
        if validate:
            validate(staged_df)
        write_text_file(self.spark, self._pending_note, label)
        self._publish(staged_df, label, publish)

    def _publish(self, staged_df: DataFrame, label: str, publish: Publisher) -> None:
        publish(staged_df, label)
        write_text_file(self.spark, self._pending_note, "")

    @property
    def _rows_folder(self) -> str:
        return child(self.folder, "rows")

    @property
    def _pending_note(self) -> str:
        return child(self.folder, "pending")
