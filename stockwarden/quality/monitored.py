"""Data sources for monitoring: rule result history and the results of the latest load."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockwarden.quality import results
from stockwarden.quality.delivery import Delivery
from stockwarden.quality.history import filter_unrecorded_runs
from stockwarden.quality.validation import PASSED
from stockwarden.run import FIRST_RUN
from stockwarden.sources.feeds import read_rule_history
from stockwarden.sources.files import exists
from stockwarden.sources.lake import Lake
from stockwarden.sources.schemas import INVENTORY


@dataclass(frozen=True)
class MonitoredLake:
    """Monitoring source that reads only the tables stored in a lake."""

    lake: Lake

    def history(self) -> DataFrame:
        """Return the recorded rule results, plus those of the latest load if not yet recorded."""
        recorded_df = self.lake.rule_history.read()
        latest_df = self.rule_results()
        return recorded_df.drop("run_bucket").unionByName(
            filter_unrecorded_runs(self.lake.rule_history, latest_df)
        )

    def rule_results(self) -> DataFrame:
        """Return one result row per rule for the latest load."""
        return self.lake.rule_results.read()

    def reason_counts(self) -> DataFrame:
        """Count quarantined fact rows by table and failure reason."""
        return results.quarantine_reason_counts(self.lake)

    def failing_reports(self) -> DataFrame:
        """Return the quarantined stock reports with their failure reasons."""
        return self.lake.quarantine(INVENTORY).read()

    def report_outcomes(self) -> DataFrame:
        """Return a `passed` flag for each stock report."""
        curated_df = self.lake.curated(INVENTORY).read().selectExpr("true AS passed")
        return curated_df.union(self.failing_reports().selectExpr("false AS passed"))


@dataclass(frozen=True)
class MonitoredFeeds:
    """Monitoring source that computes the tables a load of a raw feed directory would produce."""

    spark: SparkSession
    folder: str

    def history(self) -> DataFrame:
        """Return the rule results of previous loads."""
        return read_rule_history(self.spark, self.folder)

    def rule_results(self) -> DataFrame:
        """Return one result row per rule."""
        return results.rule_results(self.reason_counts(), FIRST_RUN)

    def reason_counts(self) -> DataFrame:
        """Count fact rows by table and failure reason."""
        return results.reason_counts(self._delivery().checked)

    def failing_reports(self) -> DataFrame:
        """Return the failing stock reports with their failure reasons."""
        return self._delivery().quarantined(INVENTORY)

    def report_outcomes(self) -> DataFrame:
        """Return a `passed` flag for each stock report."""
        return self._delivery().checked(INVENTORY).selectExpr(f"{PASSED} AS passed")

    def _delivery(self) -> Delivery:
        return Delivery.from_parquet(self.spark, self.folder)


def open_monitored_source(
    spark: SparkSession, data_dir: str
) -> MonitoredLake | MonitoredFeeds:
    """Open `data_dir` as a lake if it has a curated zone, otherwise as raw Parquet feeds."""
    lake = Lake.under(spark, data_dir)
    is_lake = exists(spark, lake.curated_path)
    return MonitoredLake(lake) if is_lake else MonitoredFeeds(spark, data_dir)
