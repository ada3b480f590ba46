"""Named queries that backfill a streaming job from the feeds in `data_dir` and return its output.

The job is stopped after every batch and resumed from its checkpoint for the next.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from stockwarden.quality.delivery import Delivery
from stockwarden.sources.files import child
from stockwarden.sources.scratch import new_folder, temporary_folder
from stockwarden.streaming.backfill import backfill
from stockwarden.streaming.intake import Deduplication, Routing, RuleFailureCounts
from stockwarden.streaming.job import StreamJob
from stockwarden.streaming.matching import MATCH_WINDOW, ShipmentMatching
from stockwarden.streaming.stock import CurrentStock, DailyStockouts

# Stateful jobs limit a batch to their state retention period. Stateless jobs use three months.
DAYS_PER_BATCH = {
    Deduplication: Deduplication.RESEND_DAYS,
    ShipmentMatching: MATCH_WINDOW.days,
}
STATELESS_DAYS_PER_BATCH = 92

Job = TypeVar("Job", bound=StreamJob)


@contextmanager
def _backfilled_job(
    kind: type[Job], spark: SparkSession, data_dir: str
) -> Iterator[Job]:
    history = Delivery.from_parquet(spark, data_dir)
    job_dir = new_folder(spark, "stream")
    output = child(job_dir, "output")
    checkpoint = child(job_dir, "checkpoint")
    with temporary_folder(spark, "landing") as landing:
        job = kind(spark, landing, output, checkpoint, masters=history.curated)
        backfill(job, history, DAYS_PER_BATCH.get(kind, STATELESS_DAYS_PER_BATCH))
        yield job


def stream_inventory_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming stock reports to curated or quarantine, and count them by month and reason."""
    with _backfilled_job(Routing, spark, data_dir) as job:
        return job.result()


def stream_inventory_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stock reports that land within two weeks of their event date."""
    with _backfilled_job(Deduplication, spark, data_dir) as job:
        return job.result()


def stream_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of rule failures per landing date."""
    with _backfilled_job(RuleFailureCounts, spark, data_dir) as job:
        return job.result()


def stream_daily_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily stockout rates per store, accepting reports up to a week late."""
    with _backfilled_job(DailyStockouts, spark, data_dir) as job:
        return job.result()


def stream_current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest stock level per store and product, with a reorder flag."""
    with _backfilled_job(CurrentStock, spark, data_dir) as job:
        return job.result()


def stream_order_shipment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the shipment and order streams, including unmatched shipments in the result."""
    with _backfilled_job(ShipmentMatching, spark, data_dir) as job:
        job.finish()
        return job.result()
