"""Backfill a new streaming job from historical feed data."""

from functools import partial

from pyspark.sql.functions import xxhash64

from stockwarden.actions import run_concurrently, unsorted_writes
from stockwarden.functions.days import LANDING_DATE
from stockwarden.quality.delivery import Delivery
from stockwarden.sources.files import (
    child,
    exists,
    list_names,
    rename,
    touch_in_order,
    write_text_file,
)
from stockwarden.sources.schemas import Table
from stockwarden.streaming.job import StreamJob

# Small row groups let many tasks read a batch in parallel even when it has few files.
_ROWS_PER_ROW_GROUP = 50_000


def backfill(job: StreamJob, history: Delivery, days_per_batch: int) -> None:
    """Run a job over historical feeds, whose files may be in any order.

    Watermarks depend on landing order, so each feed is range-partitioned once by landing time.
    The files are replayed in that order, in windows of `days_per_batch` days, which also bounds
    the job's state; the result does not depend on `files_per_batch`. The job resumes from its
    checkpoint for each window. To resume an interrupted backfill, rerun it with the same arguments.
    """
    if any(list_names(job.spark, job.landing_folder(table)) for table in job.feeds):
        job.run_available()
    tasks = [
        partial(_stage_time_spans, job, history, table, days_per_batch)
        for table in job.feeds
    ]
    pending_spans = dict(
        zip(job.feeds, run_concurrently(job.spark, tasks), strict=True)
    )
    for span in sorted(set().union(*pending_spans.values())):
        for table in job.feeds:
            if span in pending_spans[table]:
                _land_span(job, table, span)
        job.run_available()


def _staging_path(job: StreamJob, table: Table, *segments: str) -> str:
    return child(job.landing, "backfill", table.name, *segments)


def _stage_time_spans(
    job: StreamJob, history: Delivery, table: Table, days: int
) -> set[int]:
    """Stage one partition per time span, unless already staged, and return the pending spans."""
    if not exists(job.spark, _staging_path(job, table, "sorted")):
        raw_df = history.raw(table)
        ranged_df = raw_df.repartitionByRange("landed_at", xxhash64(*raw_df.columns))
        spans_df = ranged_df.selectExpr(
            "*", f"floor(unix_date({LANDING_DATE}) / {days}) AS span"
        )
        writer = spans_df.write.option(
            "parquet.block.row.count.limit", _ROWS_PER_ROW_GROUP
        )
        with unsorted_writes(raw_df.sparkSession):
            writer.parquet(
                _staging_path(job, table, "spans"), mode="overwrite", partitionBy="span"
            )
        write_text_file(job.spark, _staging_path(job, table, "sorted"), "")
    names = list_names(job.spark, _staging_path(job, table, "spans"))
    return {
        int(name.removeprefix("span=")) for name in names if name.startswith("span=")
    }


def _land_span(job: StreamJob, table: Table, span: int) -> None:
    """Move a staged span into the landing folder, touching its files in part-number order.

    The file source reads files by modification time, and part numbers follow the range order.
    """
    span_path = _staging_path(job, table, "spans", f"span={span}")
    part_files = [
        name for name in list_names(job.spark, span_path) if name.startswith("part-")
    ]
    part_files.sort(key=lambda name: int(name.split("-")[1]))
    touch_in_order(job.spark, [child(span_path, name) for name in part_files])
    rename(
        job.spark,
        span_path,
        child(job.landing_folder(table), f"backfill-{span}.parquet"),
    )
