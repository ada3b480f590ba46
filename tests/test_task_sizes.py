"""Tests that task size stays bounded as input grows and that jobs avoid unnecessary I/O."""

import pytest

from stockwarden.operators import sized
from stockwarden.plans import compaction, control_totals
from stockwarden.plans.drill import run_fault_injection
from stockwarden.preparation.queries import replenishment_orders
from stockwarden.quality import history
from stockwarden.quality.delivery import Delivery
from stockwarden.quality.monitored import MonitoredLake
from stockwarden.run import AS_OF
from stockwarden.sources.schemas import INVENTORY, RULE_RESULT_COLUMNS, to_ddl
from stockwarden.sources.stored import StoredTable
from tests.feeds import report
from tests.helpers import values, watching_writes, max_shuffle_partitions


@pytest.fixture
def tasks(spark, monkeypatch) -> int:
    """Size tasks at one row each and return a task count of three times the default parallelism."""
    monkeypatch.setattr(sized, "ROWS_PER_TASK", 1)
    return 3 * spark.sparkContext.defaultParallelism


@pytest.fixture
def low_stock(raw_zone, tasks) -> str:
    """Write raw feeds with one low-stock report per task and return their directory."""
    return raw_zone(
        inventory_daily=[report(f"{2024 - n}-03-01", stock=3) for n in range(tasks)]
    )


def test_reconciliation_shuffle_partitions_scale_with_row_count(
    spark, lake, low_stock, tasks
):
    source_df = Delivery.from_parquet(spark, low_stock).typed(INVENTORY)
    monthly_totals_df = control_totals.reconcile(lake, source_df)
    assert max_shuffle_partitions(monthly_totals_df, "event_date") == tasks
    assert [row.missing_rows for row in monthly_totals_df.collect()] == [1] * tasks


def test_replenishment_shuffle_partitions_scale_with_row_count(
    large_scale_spark, low_stock, tasks
):
    with watching_writes(lambda df: df) as written_dfs:
        orders_df = replenishment_orders(large_scale_spark, low_stock)
    for key in ("product_id", "event_date"):
        assert max(max_shuffle_partitions(df, key) for df in written_dfs) == tasks
    assert values(orders_df, "po_id") == [f"PO{i + 1:08d}" for i in range(tasks)]


def test_curated_inventory_partitions_scale_with_row_count(
    large_scale_spark, low_stock, tasks
):
    curated_df = Delivery.from_parquet(large_scale_spark, low_stock).curated(INVENTORY)
    assert curated_df.rdd.getNumPartitions() == curated_df.count() == tasks


def test_compaction_writes_partitions_without_sorting(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path / "table"), {"id": "long", "month": "int"}, ("month",)
    )
    df = spark.range(12, numPartitions=3).selectExpr("id", "int(id % 2) AS month")
    df.write.parquet(table.path, partitionBy="month")
    spark.sql(
        "CREATE TABLE by_month (id long, month long) USING parquet PARTITIONED BY (month)"
    )

    def write_plan_has_sort(_df=None) -> bool:
        plan_df = spark.sql(
            "EXPLAIN INSERT INTO by_month SELECT id, id % 2 FROM range(9)"
        )
        return "Sort" in plan_df.first().plan

    with watching_writes(write_plan_has_sort) as sort_flags:
        compaction.compact(table)
    assert sort_flags == [False, False] and write_plan_has_sort()
    assert values(compaction.file_counts(table), "files") == [1, 1]


def test_fault_injection_omits_results_and_original_keys_for_clean_rows(
    spark, deliver, tmp_path
):
    delivery = deliver(inventory_daily=[report(f"{2024 - n}-03-01") for n in range(50)])
    with watching_writes(lambda df: df.count()) as row_counts:
        run_fault_injection(
            delivery.curated(INVENTORY), delivery.curated, str(tmp_path), AS_OF, 0.02, 0
        )
    *_earlier_counts, validation_result_count, _caught_count = row_counts
    # Seven injected faults, plus the clean report that one of them duplicates.
    assert validation_result_count == 8
    corrupted_df = spark.read.csv(
        str(tmp_path / "inventory_with_faults.csv"), header=True
    )
    assert values(
        corrupted_df, "count(*)", "count(issue)", "count(original_store_id)"
    ) == [(51, 7, 7)]


def test_latest_run_lookup_scans_one_history_partition(spark, lake, capsys):
    def make_results_df(*run_ids):
        rows = [
            (run_id, "shipments", "rule", "PySpark", "High", "PASS", 0, "2024")
            for run_id in run_ids
        ]
        return spark.createDataFrame(rows, to_ddl(RULE_RESULT_COLUMNS))

    history.record_runs(lake.rule_history, make_results_df(*"abcd"))
    for latest_run_id, expected_run_ids in (("d", "abcd"), ("e", "abcde")):
        lake.rule_results.overwrite(make_results_df(latest_run_id))
        history_df = MonitoredLake(lake).history()
        history_df.explain("formatted")
        assert "run_bucket=" in capsys.readouterr().out
        assert values(history_df, "ingest_run_id") == list(expected_run_ids)
