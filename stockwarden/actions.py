"""Helpers for jobs that run multiple Spark actions on the same DataFrame or concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 32
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_ACTIVE_UNSORTED_WRITES: Counter[SparkSession] = Counter()
_UNSORTED_WRITES_LOCK = Lock()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so that partitioned writes skip the sort.

    Contexts may overlap. An existing session setting is not overridden.
    """
    with _UNSORTED_WRITES_LOCK:
        owns_conf = (
            spark in _ACTIVE_UNSORTED_WRITES
            or spark.conf.get(_MAX_WRITERS_CONF, None) is None
        )
        if owns_conf:
            spark.conf.set(_MAX_WRITERS_CONF, MAX_OPEN_FILES)
            _ACTIVE_UNSORTED_WRITES[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _UNSORTED_WRITES_LOCK:
                _ACTIVE_UNSORTED_WRITES[spark] -= 1
                if not _ACTIVE_UNSORTED_WRITES[spark]:
                    del _ACTIVE_UNSORTED_WRITES[spark]
                    spark.conf.unset(_MAX_WRITERS_CONF)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent actions concurrently so that small writes do not leave the cluster idle.

    Returns results in input order. Waits for all actions to finish before raising any exception.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
