"""A single delivery of raw tables, cast and validated on demand."""

from collections.abc import Sequence
from copy import copy
from datetime import datetime
from functools import cache, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stockwarden.actions import run_concurrently
from stockwarden.quality import validation
from stockwarden.sources.csv_files import read_csv
from stockwarden.sources.feeds import filter_by_landing_time, read_feed, cast_to_schema
from stockwarden.sources.files import child, qualify_path
from stockwarden.sources.schemas import FACTS, INVENTORY, Table, TableProvider
from stockwarden.sources.scratch import materialize


class Delivery:
    """Lazy views of the delivered tables at each stage, from raw strings to curated rows."""

    def __init__(self, read: TableProvider):
        self._read = cache(read)
        self._passed: dict[Table, DataFrame] = {}

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, folder: str, inventory_feed: str = INVENTORY.name
    ) -> Self:
        """Read the `<table>.parquet` feeds in `folder`, using `inventory_feed` for inventory."""

        def read(table: Table) -> DataFrame:
            name = inventory_feed if table is INVENTORY else table.name
            return read_feed(spark, folder, name, table.feed_columns)

        return cls(read)

    @staticmethod
    def from_csv(
        spark: SparkSession, folder: str, inventory_file: str = f"{INVENTORY.name}.csv"
    ) -> "Delivery":
        """Read the `<table>.csv` files in `folder`, using `inventory_file` for inventory."""
        return _CsvDelivery(spark, folder, inventory_file)

    def verify(self, tables: Sequence[Table]) -> None:
        """Fail fast on missing required columns. No-op for Parquet, whose schema is declared."""

    def require_apart_from(self, output_dir: str) -> None:
        """Raise if writing CSV tables to `output_dir` would overwrite this delivery's files."""

    def raw(self, table: Table) -> DataFrame:
        """Return all rows as delivered, with values as strings."""
        return self._read(table)

    def landed_after(self, table: Table, instant: datetime | None) -> DataFrame:
        """Return the raw rows that landed after `instant`, or all rows if it is None."""
        return filter_by_landing_time(self.raw(table), instant, None)

    def typed(self, table: Table) -> DataFrame:
        """Return all rows cast to the table's schema; unparseable values become null."""
        return cast_to_schema(self.raw(table), table)

    def checked(self, table: Table, by_month: bool = False) -> DataFrame:
        """Return a fact table's typed rows with a `failures` column; see `validation.check`."""
        return validation.check(self.typed(table), table, self.curated, by_month)

    def knowing(self, table: Table, checked: DataFrame) -> Self:
        """Return a copy that derives a table's curated rows from materialized `checked` rows."""
        updated = copy(self)
        updated._passed = self._passed | {
            table: checked.filter(validation.PASSED).drop("failures")
        }
        return updated

    def curated(self, table: Table) -> DataFrame:
        """Return the valid typed rows. Master tables have no rules and are returned in full."""
        if table in self._passed:
            return self._passed[table]
        df = self.typed(table)
        return (
            validation.filter_valid_rows(df, table, self.curated)
            if table in FACTS
            else df
        )

    def quarantined(self, table: Table) -> DataFrame:
        """Return a fact table's invalid typed rows with their `failure_reason`."""
        invalid_rows = self.checked(table).filter(validation.FAILED)
        return validation.with_failure_reason(invalid_rows, table)


class _CsvDelivery(Delivery):
    """Converts each CSV file to Parquet once, so probes and joins benefit from column pruning."""

    def __init__(self, spark: SparkSession, folder: str, inventory_file: str):
        super().__init__(partial(self.landed_after, instant=None))
        self._spark = spark
        self._folder = folder
        self._inventory_file = inventory_file

    def verify(self, tables: Sequence[Table]) -> None:
        run_concurrently(self._spark, [partial(self.raw, table) for table in tables])

    def require_apart_from(self, output_dir: str) -> None:
        if qualify_path(self._spark, output_dir) == qualify_path(
            self._spark, self._folder
        ):
            raise ValueError(f"The output would replace its own input, {self._folder}.")

    def landed_after(self, table: Table, instant: datetime | None) -> DataFrame:
        name = self._inventory_file if table is INVENTORY else f"{table.name}.csv"
        return materialize(
            read_csv(self._spark, child(self._folder, name), table, instant)
        )
