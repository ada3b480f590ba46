"""Test batch load idempotency, recovery from write failures, and subsequent deliveries."""

import logging

import pytest

from stockwarden.plans import load
from stockwarden.quality.delivery import Delivery
from stockwarden.run import FIRST_RUN, SECOND_RUN, Run
from stockwarden.sources.lake import Lake
from stockwarden.sources.schemas import FACTS, INVENTORY, ORDERS, PRODUCTS, SHIPMENTS
from tests.feeds import order, product, report, shipment
from tests.helpers import SimulatedFailure, data_files, stopping_at, values

FACT_ROWS = {
    "inventory_daily": [
        report("2024-02-01"),
        report("2024-03-01"),
        report("2024-03-02", sold=-1),
    ],
    "purchase_orders": [
        order("O1"),
        order("O1"),
        order("O2", order_date=None),
        order(None),
    ],
    "shipments": [
        shipment("H1"),
        shipment("H2", received_date=None),
        shipment("H3", "O9"),
    ],
}
EXPECTED_CURATED_KEYS = {
    INVENTORY: ["2024-02-01", "2024-03-01"],
    ORDERS: ["O1", "O1", "O2"],
    SHIPMENTS: ["H1", "H2"],
}
EXPECTED_QUARANTINED_KEYS = {
    INVENTORY: ["2024-03-02"],
    ORDERS: [None],
    SHIPMENTS: ["H3"],
}


def _get_keys_by_table(zone):
    return {
        table: values(zone(table).read(), f"string({table.key[0]})") for table in FACTS
    }


def _assert_load_complete(lake):
    assert _get_keys_by_table(lake.curated) == EXPECTED_CURATED_KEYS
    assert _get_keys_by_table(lake.quarantine) == EXPECTED_QUARANTINED_KEYS
    assert values(lake.curated(PRODUCTS).read(), "product_id") == ["P1", "P2"]
    assert values(lake.rule_results.read(), "count(*)", "sum(failed_row_count)") == [
        (24, 3)
    ]
    assert values(lake.table_scores.read(), "passed_rules") == [5, 6, 10]


def test_load_adds_audit_columns_logs_row_counts_and_is_idempotent(
    deliver, lake, caplog
):
    delivery = deliver(**FACT_ROWS)
    with caplog.at_level(logging.INFO, "stockwarden"):
        for _attempt in range(2):
            load.run_load(delivery, lake, FIRST_RUN)
    _assert_load_complete(lake)
    assert caplog.text.count("purchase_orders has 3 passed and 1 failed rows") == 2

    metadata_columns = (
        "ingest_run_id",
        "unix_seconds(processed_at)",
        "failure_reason",
        "year",
        "month",
    )
    started_at = FIRST_RUN.started_at.timestamp()
    assert values(lake.curated(INVENTORY).read(), *metadata_columns)[0] == (
        "run_001",
        started_at,
        "",
        2024,
        2,
    )
    assert values(
        lake.quarantine(INVENTORY).read(), *metadata_columns, "failed_at"
    ) == [
        (
            "run_001",
            started_at,
            "units_sold_non_negative",
            2024,
            3,
            "2024-07-01T06:00:00Z",
        )
    ]
    assert len(data_files(f"{lake.curated(INVENTORY).path}/year=2024/month=3")) == 1


def test_shipment_validation_reuses_validated_orders(deliver, lake, monkeypatch):
    staged_tables, original_typed = [], Delivery.typed

    def spy_typed(delivery, table):
        staged_tables.append(table)
        return original_typed(delivery, table)

    monkeypatch.setattr(Delivery, "typed", spy_typed)
    orders = [order("O1"), order("O2", order_qty="0")]
    shipments = [shipment("H1", "O1"), shipment("H2", "O2")]
    load.run_load(deliver(purchase_orders=orders, shipments=shipments), lake, FIRST_RUN)
    assert [staged_tables.count(table) for table in FACTS] == [1, 1, 1]
    assert (
        _get_keys_by_table(lake.curated)[SHIPMENTS],
        _get_keys_by_table(lake.quarantine)[SHIPMENTS],
    ) == (["H1"], ["H2"])


@pytest.mark.parametrize(
    ("zone", "name", "damage"),
    [
        ("curated_path", "products", "part"),
        ("curated_path", "inventory_daily", "part"),
        ("curated_path", "purchase_orders", "all"),
        ("quarantine_path", "shipments", "nothing"),
        ("results_path", "table_scores", "nothing"),
    ],
)
def test_retry_after_write_failure_matches_uninterrupted_load(
    deliver, lake, zone, name, damage
):
    delivery = deliver(**FACT_ROWS)
    with stopping_at(f"{getattr(lake, zone)}/{name}", damage), pytest.raises(
        SimulatedFailure
    ):
        load.run_load(delivery, lake, FIRST_RUN)
    load.run_load(delivery, lake, FIRST_RUN)
    _assert_load_complete(lake)


@pytest.mark.parametrize(
    ("next_run", "is_kept"), [(FIRST_RUN, True), (SECOND_RUN, False)]
)
def test_retry_skips_completed_tables_only_for_same_run(
    deliver, lake, next_run, is_kept
):
    delivery = deliver(**FACT_ROWS)
    with stopping_at(lake.curated(SHIPMENTS).path), pytest.raises(SimulatedFailure):
        load.run_load(delivery, lake, FIRST_RUN)
    files_before = data_files(lake.curated(INVENTORY).path)
    load.run_load(delivery, lake, next_run)
    assert (data_files(lake.curated(INVENTORY).path) == files_before) is is_kept
    _assert_load_complete(lake)


def test_valid_delivery_overwrites_its_partitions_and_clears_stale_data(deliver, lake):
    load.run_load(deliver(**FACT_ROWS), lake, FIRST_RUN)
    february_files = data_files(f"{lake.curated(INVENTORY).path}/year=2024/month=2")

    corrected_delivery = deliver(
        inventory_daily=[report("2024-03-09")], products=[product("P1")]
    )
    load.run_load(corrected_delivery, lake, SECOND_RUN)

    assert _get_keys_by_table(lake.curated) == EXPECTED_CURATED_KEYS | {
        INVENTORY: ["2024-02-01", "2024-03-09"]
    }
    assert february_files <= data_files(lake.curated(INVENTORY).path)
    assert _get_keys_by_table(lake.quarantine) == {table: [] for table in FACTS}
    assert values(lake.curated(PRODUCTS).read(), "product_id") == ["P1"]
    assert set(values(lake.rule_results.read(), "ingest_run_id", "status")) == {
        ("run_002", "PASS")
    }


def test_partition_keeps_existing_rows_when_all_redelivered_rows_are_invalid(
    deliver, lake
):
    load.load_curated(deliver(inventory_daily=[report()]), INVENTORY, lake, FIRST_RUN)
    load.load_curated(
        deliver(inventory_daily=[report(price="0")]), INVENTORY, lake, SECOND_RUN
    )
    assert values(lake.curated(INVENTORY).read(), "ingest_run_id") == ["run_001"]


def test_lake_rejects_same_path_for_curated_and_quarantine(spark, tmp_path):
    with pytest.raises(ValueError, match="a folder of its own"):
        Lake(
            spark, f"{tmp_path}/zone", f"file://{tmp_path}/zone/", f"{tmp_path}/results"
        )


def test_run_rejects_blank_id():
    with pytest.raises(ValueError, match="not blank"):
        Run(" ")
