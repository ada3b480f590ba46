"""Registers lake folders as external tables so that SQL users can query them by name."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from stockwarden.actions import run_concurrently
from stockwarden.functions.parsing import literal
from stockwarden.operators.rows import union_all
from stockwarden.sources.files import child, make_folder, qualify_path
from stockwarden.sources.lake import Lake
from stockwarden.sources.schemas import FACTS, MASTERS, to_ddl
from stockwarden.sources.stored import StoredTable

CURATED, QUALITY = "curated", "quality"


@dataclass(frozen=True)
class Catalog:
    """Manages the `<prefix>_curated` and `<prefix>_quality` databases for one lake."""

    lake: Lake
    prefix: str = "retail"

    def __post_init__(self) -> None:
        if not (self.prefix.isascii() and self.prefix.isidentifier()):
            raise ValueError(
                f"A database prefix must be a plain name, not {self.prefix!r}."
            )

    def name(self, area: str, table_name: str) -> str:
        """Return the qualified name of a table or view in the curated or quality database."""
        return f"{self.prefix}_{area}.{table_name}"

    def tables(self) -> list[tuple[str, str, StoredTable]]:
        """Return the area, name and `StoredTable` of each external table."""
        lake = self.lake
        return [
            *((CURATED, table.name, lake.curated(table)) for table in FACTS + MASTERS),
            (QUALITY, "dq_rule_results", lake.rule_results),
            (QUALITY, "dq_table_scores", lake.table_scores),
            *(
                (QUALITY, f"quarantine_{table.name}", lake.quarantine(table))
                for table in FACTS
            ),
        ]

    def register(self) -> None:
        """Create missing databases and tables, and discover new files and partitions.

        No data is copied or changed. Run it after every load.
        """
        spark = self.lake.spark
        for area in (CURATED, QUALITY):
            spark.sql(self._create_database(area))
        run_concurrently(
            spark, [partial(self._register, *entry) for entry in self.tables()]
        )

    def statements(self) -> list[str]:
        """Return the SQL statements equivalent to `register`, for use in any session."""
        statements = [self._create_database(area) for area in (CURATED, QUALITY)]
        for area, table_name, stored_table in self.tables():
            statements += self._create_and_refresh(
                self.name(area, table_name), stored_table
            )
        return statements

    def describe(self) -> DataFrame:
        """Return each catalog table's partition columns, partition count and row count."""
        return union_all(self._describe(*entry) for entry in self.tables())

    def _create_database(self, area: str) -> str:
        location = qualify_path(
            self.lake.spark, child(self.lake.state_folder("databases"), area)
        )
        return f"CREATE DATABASE IF NOT EXISTS {self.prefix}_{area} LOCATION {literal(location)}"

    def _create_and_refresh(self, name: str, stored_table: StoredTable) -> list[str]:
        create_clause = f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(stored_table.columns)}) USING parquet"
        location_clause = (
            f"LOCATION {literal(qualify_path(stored_table.spark, stored_table.path))}"
        )
        if not stored_table.partition_columns:
            return [f"{create_clause} {location_clause}", f"REFRESH TABLE {name}"]
        # Partition discovery fails if the table folder does not exist.
        make_folder(stored_table.spark, stored_table.path)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(stored_table.partition_columns)})"
        )
        return [
            f"{create_clause} {partition_clause} {location_clause}",
            f"MSCK REPAIR TABLE {name} SYNC PARTITIONS",
        ]

    def _register(self, area: str, table_name: str, stored_table: StoredTable) -> None:
        spark = self.lake.spark
        name = self.name(area, table_name)
        if spark.catalog.tableExists(name):
            self._require_location(name, stored_table.path)
        for statement in self._create_and_refresh(name, stored_table):
            spark.sql(statement)

    def _require_location(self, name: str, path: str) -> None:
        details = self.lake.spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        location = details.filter("col_name = 'Location'").first().data_type
        if qualify_path(self.lake.spark, location) != qualify_path(
            self.lake.spark, path
        ):
            raise ValueError(
                f"{name} belongs to the lake at {location}. Choose another prefix."
            )

    def _describe(
        self, area: str, table_name: str, stored_table: StoredTable
    ) -> DataFrame:
        spark = self.lake.spark
        name = self.name(area, table_name)
        partition_count = (
            spark.sql(f"SHOW PARTITIONS {name}").count()
            if stored_table.partition_columns
            else 0
        )
        return spark.table(name).selectExpr(
            f"'{area}' AS area",
            f"'{table_name}' AS table_name",
            f"nullif('{','.join(stored_table.partition_columns)}', '') AS partition_columns",
            f"{partition_count}L AS partition_count",
            "count(*) AS row_count",
        )
