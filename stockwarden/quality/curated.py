"""Access to validated rows, the input for analytics and models."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stockwarden.operators.rows import max_row_per_key
from stockwarden.quality.delivery import Delivery
from stockwarden.sources.files import exists
from stockwarden.sources.lake import Lake
from stockwarden.sources.masters import reorder_terms
from stockwarden.sources.schemas import (
    INVENTORY,
    MASTERS,
    PRODUCTS,
    Table,
    TableProvider,
)


@dataclass(frozen=True)
class CuratedTables:
    """Typed, validated tables. `rows` returns a fact table's valid rows or a full master table."""

    rows: TableProvider
    is_stored: bool = False

    @classmethod
    def of_lake(cls, lake: Lake) -> Self:
        """Read a lake's curated tables without revalidating them."""

        def read(table: Table) -> DataFrame:
            lake_table = lake.curated(table)
            # Treating a missing master table as empty would make every id in the lake look unknown.
            if table in MASTERS and not exists(lake.spark, lake_table.path):
                raise FileNotFoundError(
                    f"No load has stored {table.name} in {lake.curated_path}."
                )
            return lake_table.read().selectExpr(*table.typed_columns)

        return cls(read, is_stored=True)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Read the lake under `folder`, or validate its raw Parquet feeds if there is no lake."""
        lake = Lake.under(spark, folder)
        if exists(spark, lake.curated_path):
            return cls.of_lake(lake)
        return cls(Delivery.from_parquet(spark, folder).curated)

    @property
    def inventory(self) -> DataFrame:
        """Inventory rows, unique by day, store and product."""
        return self.rows(INVENTORY)

    @property
    def reorder_terms(self) -> DataFrame:
        """One row per product, with its supplier, reorder level and reorder quantity."""
        return reorder_terms(self.rows(PRODUCTS))

    def current(self, table: Table) -> DataFrame:
        """Return the latest row for each order or shipment id, by `landed_at`."""
        return max_row_per_key(self.rows(table), table.key, first_by=["landed_at"])
