"""Working folders in the shared storage that the cluster names in `spark.checkpoint.dir`.

A table written there outlives any executor, which makes it the place to cut a lineage.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from stockwarden.sources.files import child, resolve_hadoop_path, make_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parent of all scratch folders, unique to this process.
_OWN_FOLDER = f"stockwarden-{uuid.uuid4().hex}"


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"


def _scratch_path(spark: SparkSession, *names: str) -> str:
    return child(_shared_root(spark), _OWN_FOLDER, *names)


def _unique_name(purpose: str) -> str:
    return f"{purpose}-{uuid.uuid4().hex}"


@contextmanager
def _managed_folder(spark: SparkSession, *names: str) -> Iterator[str]:
    folder = _scratch_path(spark, *names)
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path. It is left in place, as lazy DataFrames may still read it."""
    return _scratch_path(spark, _unique_name(purpose))


def temporary_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Return a context manager that creates a unique scratch folder and deletes it on exit."""
    return _managed_folder(spark, _unique_name(purpose))


def scratch_space(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that deletes all of this process's scratch folders on exit.

    Use it to wrap the whole program.
    """
    return _managed_folder(spark)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back.

    Downstream steps then avoid recomputation, see the same rows after executor loss, and are
    planned with the table's actual size instead of an estimate.
    """
    spark = rows.sparkSession
    path = path or new_folder(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
