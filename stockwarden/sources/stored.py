"""A Parquet table with an explicit schema and idempotent overwrite and merge operations."""

import secrets
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, lit

from stockwarden.actions import cached, run_concurrently, unsorted_writes
from stockwarden.sources.feeds import create_empty_df
from stockwarden.sources.files import child, exists
from stockwarden.sources.journal import Journal
from stockwarden.sources.schemas import Columns, to_ddl

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at `path`. Partition columns, if any, are small integers: months or buckets.

    The `optional` string columns are filled with nulls when missing from the input.
    """

    spark: SparkSession
    path: str
    columns: Columns
    partition_columns: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def journal(self) -> Journal:
        """The write-ahead journal for partitions that a merge or compaction is about to replace."""
        return Journal(self.spark, f"{self.path.rstrip('/')}.journal")

    def read(self, with_files: bool = False) -> DataFrame:
        """Read the table's current contents, or return an empty DataFrame if it does not exist.

        `with_files` adds the `file_path` and `file_size` metadata columns.
        """
        file_columns = (
            {"file_path": "string", "file_size": "bigint"} if with_files else {}
        )
        if not exists(self.spark, self.path):
            return create_empty_df(self.spark, self.columns | file_columns)
        df = self.spark.read.schema(to_ddl(self.columns)).parquet(self.path)
        return df.selectExpr(
            *self.columns, *(f"_metadata.{name}" for name in file_columns)
        )

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, pruning all others."""
        if not partitions:
            return create_empty_df(self.spark, self.columns)
        return self.read().filter(self.in_partitions(partitions))

    def partition_name(self) -> Column:
        """The name of the partition that a row falls in, like `year=2024/month=3`."""
        segments = [
            f"'{name}=' || coalesce(string({name}), '{_NULL_PARTITION}')"
            for name in self.partition_columns
        ]
        return expr(" || '/' || ".join(segments) or "''")

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return self.partition_name().isin(sorted(partitions))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions present in `df`."""
        partitions_df = df.select(*self.partition_columns).distinct()
        return {
            name for (name,) in partitions_df.select(self.partition_name()).collect()
        }

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, even if `df` is empty, so that no stale data remains."""
        self._writer(df, "static").parquet(self.path, mode="overwrite")

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        """Append `df` to the table. See `replace_partitions` for `arranged`."""
        writer = self._writer(df, "static", arranged)
        # With a reused attempt ID, Hadoop would also commit the files left by a killed job.
        writer.option(_ATTEMPT_SETTING, secrets.randbits(31))
        with unsorted_writes(df.sparkSession):
            writer.parquet(self.path, mode="append")

    def replace_partitions(self, df: DataFrame, arranged: bool = False) -> None:
        """Replace only the partitions present in `df`, using dynamic partition overwrite.

        Set `arranged` to skip the shuffle when `df` is already clustered by partition. Tasks do
        not sort their rows, so they can write files of any size.
        """
        with unsorted_writes(df.sparkSession):
            self._writer(df, "dynamic", arranged).parquet(self.path, mode="overwrite")

    def rewrite_partitions(
        self, partitions: Collection[str], df: DataFrame, arranged: bool = False
    ) -> None:
        """Run `replace_partitions`, then truncate any of `partitions` that have no rows in `df`."""
        write = partial(self.replace_partitions, df, arranged)
        written, _ = run_concurrently(
            self.spark, [partial(self.partitions_of, df), write]
        )
        empty_df = create_empty_df(self.spark, self.columns).drop(
            *self.partition_columns
        )
        for partition in set(partitions) - written:
            if exists(self.spark, partition_path := child(self.path, partition)):
                empty_df.write.parquet(partition_path, mode="overwrite")

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions present in `updates_df` as `merge_fn(existing_df, updates_df)`.

        An interrupted merge loses no data: the next merge recovers it first.
        """
        self.recover()
        existing_df = self.read()
        updates_df = self._completed(updates_df)
        if not exists(self.spark, self.path):
            self._publish(merge_fn(existing_df, updates_df).selectExpr(*self.columns))
            return
        with cached(updates_df):
            if self.partition_columns:
                affected_partitions = self.partitions_of(updates_df)
                if not affected_partitions:
                    return
                existing_df = self.read_partitions(affected_partitions)
            merged_df = merge_fn(existing_df, updates_df).selectExpr(*self.columns)
            self.journal.commit(merged_df, "merge", self._publish)

    def recover(self) -> None:
        """Complete any merge or compaction that was interrupted while replacing partitions."""
        self.journal.recover(self._publish)

    def _publish(self, df: DataFrame, _label: str = "") -> None:
        """Write all columns of `df`, which may have been journalled with a wider schema."""
        table = replace(self, columns=dict(df.dtypes))
        write = table.replace_partitions if self.partition_columns else table.overwrite
        write(df)

    def _completed(self, df: DataFrame) -> DataFrame:
        missing_columns = (name for name in self.optional if name not in df.columns)
        null_columns = {name: lit(None).cast("string") for name in missing_columns}
        return df.withColumns(null_columns) if null_columns else df

    def _writer(
        self, df: DataFrame, mode: str, arranged: bool = False
    ) -> DataFrameWriter:
        df = self._completed(df).selectExpr(*self.columns)
        if not arranged:
            # Rebalance to coalesce small partitions into few files and split skewed ones.
            df = df.hint("rebalance", *self.partition_columns)
        writer = df.write.option("partitionOverwriteMode", mode)
        return writer.partitionBy(*self.partition_columns)
