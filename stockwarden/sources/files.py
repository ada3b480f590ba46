"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import time
from collections.abc import Iterable

from pyspark.sql import SparkSession


def child(folder: str, *names: str) -> str:
    """Join path segments, preserving any URI scheme."""
    return "/".join((str(folder).rstrip("/"), *names))


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves the same way in every session."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder within one file system. The destination must not exist."""
    (file_system, source), (_, destination) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(destination.getParent())
    if exists(spark, new_path) or not file_system.rename(source, destination):
        raise OSError(f"Cannot rename {path} to {new_path}.")


def touch_in_order(spark: SparkSession, paths: Iterable[str]) -> None:
    """Set each file's modification time to now, keeping the timestamps strictly increasing."""
    for path in paths:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.setTimes(hadoop_path, time.time_ns() // 10**6, -1)
        time.sleep(0.001)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def parquet_row_count(spark: SparkSession, path: str) -> int:
    """Read the row count from a Parquet file's footer."""
    to_input_file = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath
    input_file = to_input_file(
        resolve_hadoop_path(spark, path)[1], spark._jsc.hadoopConfiguration()
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file
    )
    try:
        return reader.getRecordCount()
    finally:
        reader.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
