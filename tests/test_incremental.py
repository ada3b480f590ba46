"""Test that incremental loads match a full load regardless of batch boundaries or failures."""

import os

import pytest

from stockwarden.plans import load
from stockwarden.plans.incremental import IncrementalLoad
from stockwarden.plans.replay import replay_quarantine
from stockwarden.quality.delivery import Delivery
from stockwarden.run import FIRST_RUN, SECOND_RUN
from stockwarden.sources.catalog import Catalog
from stockwarden.sources.lake import Lake
from stockwarden.sources.schemas import INVENTORY, MASTERS, ORDERS, SHIPMENTS
from tests.feeds import (
    landing_timestamp,
    masters,
    order,
    report,
    shipment,
    write_csv_feed,
)
from tests.helpers import (
    SimulatedFailure,
    data_files,
    stopping_at,
    values,
    watching_writes,
)

MONDAY = landing_timestamp("2024-04-01")
TUESDAY = landing_timestamp("2024-04-02")

REPORTS = [
    report("2024-01-05", landed_at=MONDAY),
    report("2024-01-06", price="0", landed_at=MONDAY),
    report("2024-02-05", landed_at=MONDAY),
    report("2024-03-05", price="0", landed_at=MONDAY),
    report("2024-03-06", landed_at=MONDAY),
    report(None, landed_at=MONDAY),
    report("2024-02-05", landed_at=TUESDAY),
    report("2024-03-05", landed_at=TUESDAY),
    report("2024-03-07", landed_at=TUESDAY),
    report(None, landed_at=TUESDAY),
]


def _assert_fully_loaded(lake):
    curated_dates = values(lake.curated(INVENTORY).read(), "string(event_date)")
    assert curated_dates == ["2024-01-05", "2024-03-06", "2024-03-07"]
    assert values(
        lake.quarantine(INVENTORY).read(), "string(event_date)", "failure_reason"
    ) == [
        *[(None, "event_date_not_null; duplicate_logical_key")] * 2,
        ("2024-01-06", "price_positive"),
        *[("2024-02-05", "duplicate_logical_key")] * 2,
        ("2024-03-05", "duplicate_logical_key"),
        ("2024-03-05", "price_positive; duplicate_logical_key"),
    ]


def _list_zone_files(lake, partition_path=""):
    zone_tables = (lake.curated(INVENTORY), lake.quarantine(INVENTORY))
    return [data_files(f"{table.path}/{partition_path}") for table in zone_tables]


def test_duplicate_key_quarantines_earlier_row_without_rewriting_other_partitions(
    deliver, lake
):
    delivery = deliver(inventory_daily=REPORTS)
    job = IncrementalLoad(lake)
    job.load_until(MONDAY, delivery, FIRST_RUN)
    assert job.loaded_until() == MONDAY
    assert values(lake.curated(INVENTORY).read(), "month") == [1, 2, 3]
    january_files = _list_zone_files(lake, "year=2024/month=1")

    job.catch_up(delivery, SECOND_RUN)
    _assert_fully_loaded(lake)
    assert (
        all(january_files)
        and _list_zone_files(lake, "year=2024/month=1") == january_files
    )
    run_ids = values(lake.curated(INVENTORY).read(), "ingest_run_id")
    assert run_ids == ["run_001", "run_001", "run_002"]


def test_increment_without_newly_duplicated_keys_is_append_only(deliver, lake):
    known_duplicates = [
        report("2024-03-09", landed_at=time) for time in (MONDAY, MONDAY, TUESDAY)
    ]
    new_reports = [
        report("2024-03-07", landed_at=TUESDAY),
        report("2024-01-07", "", landed_at=TUESDAY),
    ]
    delivery = deliver(inventory_daily=REPORTS[:6] + known_duplicates + new_reports)
    job = IncrementalLoad(lake)
    job.load_until(MONDAY, delivery, FIRST_RUN)
    files_before = _list_zone_files(lake)
    job.catch_up(delivery, SECOND_RUN)
    assert all(
        old < new for old, new in zip(files_before, _list_zone_files(lake), strict=True)
    )
    assert (
        lake.quarantine(INVENTORY).read().filter("event_date = '2024-03-09'").count()
        == 3
    )


@pytest.mark.parametrize("zone", ["curated", "quarantine"])
def test_quarantined_shipment_is_released_exactly_once_when_order_arrives(
    deliver, lake, zone
):
    orphan_shipments = [
        shipment("H1", "O2"),
        shipment("H1", "O2"),
        shipment("H2", "O2", store_id="S9"),
    ]
    delivery = deliver(
        purchase_orders=[
            order("O1"),
            order("O2", order_qty="0"),
            order("O2", landed_at=TUESDAY),
        ],
        shipments=[
            *orphan_shipments,
            shipment("H3", "O3"),
            shipment("H4", "O1", landed_at=TUESDAY),
        ],
    )
    job = IncrementalLoad(lake, (ORDERS, SHIPMENTS))
    job.load_until(MONDAY, delivery, FIRST_RUN)
    assert lake.quarantine(SHIPMENTS).read().count() == 4
    with stopping_at(getattr(lake, zone)(SHIPMENTS).path, "all"), pytest.raises(
        SimulatedFailure
    ):
        job.catch_up(delivery, SECOND_RUN)
    job.catch_up(delivery, SECOND_RUN)
    assert values(lake.curated(ORDERS).read(), "po_id") == ["O1", "O2"]
    assert values(lake.curated(SHIPMENTS).read(), "shipment_id") == ["H1", "H1", "H4"]
    assert values(
        lake.quarantine(SHIPMENTS).read(), "shipment_id", "failure_reason"
    ) == [
        ("H2", "store_id_exists_in_stores"),
        ("H3", "po_id_exists_in_purchase_orders"),
    ]


def test_new_csv_files_are_loaded_exactly_once(spark, lake, tmp_path):
    for table in MASTERS:
        write_csv_feed(tmp_path / f"{table.name}.csv", table, masters()[table.name])
    for time in (MONDAY, TUESDAY):
        rows = [row for row in REPORTS if row["landed_at"] == time]
        path = write_csv_feed(
            tmp_path / f"inventory_daily.csv/{time:%a}.csv", INVENTORY, rows
        )
        os.utime(path, (time.timestamp(), time.timestamp()))
        IncrementalLoad(lake).catch_up(
            Delivery.from_csv(spark, str(tmp_path)), FIRST_RUN
        )
    _assert_fully_loaded(lake)


def test_increment_writes_full_rows_only_to_journal_and_target_zone(deliver, lake):
    delivery = deliver(inventory_daily=REPORTS)
    with watching_writes(
        lambda df: df.count() if "price" in df.columns else 0
    ) as row_counts:
        IncrementalLoad(lake).catch_up(delivery, FIRST_RUN)
    assert sum(row_counts) == 2 * len(REPORTS)
    _assert_fully_loaded(lake)


def test_large_increments_produce_same_result_as_small_increments(
    large_scale_spark, raw_zone, tmp_path
):
    delivery = Delivery.from_parquet(
        large_scale_spark, raw_zone(inventory_daily=REPORTS)
    )
    lake = Lake.under(large_scale_spark, str(tmp_path / "lake"))
    IncrementalLoad(lake).catch_up(delivery, FIRST_RUN, increments=2)
    _assert_fully_loaded(lake)


def test_replaying_increment_leaves_files_unchanged(deliver, lake):
    delivery = deliver(inventory_daily=REPORTS)
    job = IncrementalLoad(lake)
    job.catch_up(delivery, FIRST_RUN)
    files_before = _list_zone_files(lake)
    job.load_until(MONDAY, delivery, SECOND_RUN)
    job.catch_up(delivery, SECOND_RUN)
    assert _list_zone_files(lake) == files_before
    assert job.loaded_until() == TUESDAY
    _assert_fully_loaded(lake)


@pytest.mark.parametrize(
    ("zone", "damage"),
    [("curated", "part"), ("quarantine", "nothing"), ("quarantine", "all")],
)
def test_failed_increment_resumes_without_duplicating_rows(deliver, lake, zone, damage):
    delivery = deliver(inventory_daily=REPORTS)
    job = IncrementalLoad(lake)
    job.load_until(MONDAY, delivery, FIRST_RUN)
    with stopping_at(getattr(lake, zone)(INVENTORY).path, damage), pytest.raises(
        SimulatedFailure
    ):
        job.catch_up(delivery, SECOND_RUN)
    assert job.loaded_until() == MONDAY
    job.catch_up(delivery, SECOND_RUN)
    _assert_fully_loaded(lake)


def test_quarantine_partitioning_is_preserved_after_replay_and_in_catalog(
    spark, deliver, lake
):
    delivery = deliver(inventory_daily=REPORTS)
    job = IncrementalLoad(lake)
    job.load_until(MONDAY, delivery, FIRST_RUN)
    replay_quarantine(lake, delivery.curated, FIRST_RUN)
    job.catch_up(delivery, SECOND_RUN)
    _assert_fully_loaded(lake)
    Catalog(lake, "incremental").register()
    assert spark.table("incremental_quality.quarantine_inventory_daily").count() == 7


def test_incremental_load_rejects_lake_populated_by_full_load(deliver, lake):
    delivery = deliver(inventory_daily=REPORTS)
    load.load_curated(delivery, INVENTORY, lake, FIRST_RUN)
    with pytest.raises(ValueError, match="no increment has loaded"):
        IncrementalLoad(lake).catch_up(delivery, SECOND_RUN)
