"""Tests that upserts, rule history and quarantine replay are idempotent and change only target rows."""

import pytest

from stockwarden.plans import corrections, load
from stockwarden.plans.replay import replay_quarantine
from stockwarden.quality.history import record_runs
from stockwarden.run import FIRST_RUN, SECOND_RUN
from stockwarden.sources.schemas import (
    FACTS,
    INVENTORY,
    PRODUCT_UPDATES,
    RULE_RESULT_COLUMNS,
    to_ddl,
)
from tests.feeds import landing_timestamp, order, product, report, shipment
from tests.helpers import SimulatedFailure, data_files, stopping_at, values


def test_latest_valid_correction_replaces_entire_row(deliver, lake):
    initial_batch = deliver(
        inventory_daily=[report("2024-02-01"), report("2024-03-01")]
    )
    load.load_curated(initial_batch, INVENTORY, lake, FIRST_RUN)
    february_files = data_files(f"{lake.curated(INVENTORY).path}/year=2024/month=2")
    correction_rows = [
        report("2024-02-01", price="0"),
        report("2024-03-01", stock=99, landed_at=landing_timestamp("2024-04-01")),
        report(
            "2024-03-01",
            stock=30,
            price=None,
            landed_at=landing_timestamp("2024-04-02"),
        ),
        report("2024-03-01", stock=-1, landed_at=landing_timestamp("2024-04-03")),
        report("2024-03-02"),
    ]
    updates_df = deliver(inventory_daily=correction_rows).typed(INVENTORY)

    columns = ("string(event_date)", "inventory_on_hand", "price", "merge_action")
    for action_on_new_key in ("inserted", "updated"):
        merged_df = corrections.upsert_inventory(
            updates_df, initial_batch.curated, lake, SECOND_RUN
        )
        assert values(merged_df, *columns) == [
            ("2024-02-01", 10, 4.99, "kept"),
            ("2024-03-01", 30, None, "updated"),
            ("2024-03-02", 10, 4.99, action_on_new_key),
        ]
    assert february_files <= data_files(lake.curated(INVENTORY).path)
    rejected_df = lake.quarantine(INVENTORY, corrections.REJECTED_CORRECTIONS).read()
    reasons = values(rejected_df, "failure_reason")
    assert reasons == ["inventory_on_hand_non_negative", "price_positive"]


def test_diff_covers_only_replaced_months_even_with_mistyped_year(deliver):
    old_rows = [
        report("0024-03-01"),
        report("1582-10-10"),
        report("1582-10-11"),
        report("2024-03-01"),
    ]
    new_rows = [
        report("0024-03-01", price="4.990"),
        report("1582-10-10", region=None, price="5"),
    ]
    curated_dfs = [
        deliver(inventory_daily=rows).curated(INVENTORY)
        for rows in (old_rows, new_rows)
    ]
    diff_df = corrections.month_replacement_diff(*curated_dfs)
    assert values(diff_df, "string(event_date)", "change_type", "changed_columns") == [
        ("1582-10-10", "changed", "region,price"),
        ("1582-10-11", "removed", None),
    ]


def test_product_upsert_deduplicates_by_id_and_quarantines_missing_ids(deliver, lake):
    def make_update(product_id, name, day):
        return product(product_id, product_name=name, landed_at=landing_timestamp(day))

    batch = deliver(
        products=[
            product("P1"),
            product("P2", product_name="A"),
            product("P2"),
            product(None),
        ],
        product_updates=[
            make_update("P1", "Older", "2024-07-01"),
            make_update("P1", None, "2024-07-02"),
            make_update("P3", "New", "2024-07-01"),
            make_update(" ", "Nameless", "2024-07-01"),
        ],
    )
    load.load_masters(batch, lake)
    for _attempt in range(2):
        products_df = corrections.upsert_products(batch.typed(PRODUCT_UPDATES), lake)
        names = values(products_df, "product_id", "product_name")
        assert names == [("P1", None), ("P2", "Item P2"), ("P3", "New")]
        assert values(corrections.products_without_id(lake).read(), "product_id") == [
            None,
            " ",
        ]


def test_recording_a_run_replaces_only_its_own_rows(spark, lake):
    def create_results_df(*runs):
        rows = [
            (run_id, "stores", "rule", "PySpark", "High", "FAIL", failed_count, "")
            for run_id, failed_count in runs
        ]
        return spark.createDataFrame(rows, to_ddl(RULE_RESULT_COLUMNS))

    other_runs = [(f"run {i:02}", 1) for i in range(40)] * 2
    record_runs(
        lake.rule_history,
        create_results_df(*other_runs, ("retried", 5), ("retried", 6)),
    )
    record_runs(lake.rule_history, create_results_df(("retried", 7)))
    history_rows = values(lake.rule_history.read(), "ingest_run_id", "failed_row_count")
    assert history_rows == [("retried", 7), *sorted(other_runs)]


@pytest.fixture
def late_masters(deliver, lake):
    """Load rows quarantined for unknown product P9 and return master tables that include it."""
    initial_batch = deliver(
        inventory_daily=[
            report("2024-03-01"),
            report("2024-03-01", product="P9"),
            report("2024-04-01", product="P9"),
            report("2024-03-02", product="P9", price="0"),
            *[report("2024-03-03", product="P9")] * 2,
        ],
        purchase_orders=[order("O1", product_id="P9", order_date=None)] * 2,
        shipments=[shipment("H1", "O1"), shipment("H2", "O7")],
    )
    load.run_load(initial_batch, lake, FIRST_RUN)
    return deliver(products=[product("P1"), product("P9")]).curated


def _assert_released_from_quarantine(lake):
    assert [lake.curated(table).read().count() for table in FACTS] == [3, 2, 1]
    assert [
        values(lake.quarantine(table).read(), "failure_reason") for table in FACTS
    ] == [
        ["duplicate_logical_key", "duplicate_logical_key", "price_positive"],
        [],
        ["po_id_exists_in_purchase_orders"],
    ]


def test_replay_releases_orders_with_shipments_and_is_idempotent(lake, late_masters):
    for expected_counts in ([2, 2, 1], [0, 0, 0]):
        counts_df = replay_quarantine(lake, late_masters, SECOND_RUN)
        assert [
            count for _name, count in values(counts_df, "table_name", "released_rows")
        ] == expected_counts
    _assert_released_from_quarantine(lake)
    assert set(values(lake.quarantine(INVENTORY).read(), "failed_at")) == {
        FIRST_RUN.time_text
    }


def test_replay_does_not_release_row_superseded_by_correction(
    deliver, lake, late_masters
):
    correction_batch = deliver(
        inventory_daily=[report("2024-04-01", product="P9", stock=77)]
    )
    corrections.upsert_inventory(
        correction_batch.typed(INVENTORY), late_masters, lake, SECOND_RUN
    )
    replay_quarantine(lake, late_masters, SECOND_RUN)
    curated_df, quarantined_df = (
        zone(INVENTORY).read() for zone in (lake.curated, lake.quarantine)
    )
    assert values(curated_df.filter("month = 4"), "inventory_on_hand") == [77]
    assert values(quarantined_df.filter("month = 4"), "failure_reason") == [
        "duplicate_logical_key"
    ]


@pytest.mark.parametrize("zone", ["curated", "quarantine"])
def test_interrupted_replay_recovers_without_data_loss_or_duplicates(
    lake, late_masters, zone
):
    with stopping_at(getattr(lake, zone)(INVENTORY).path, "part"), pytest.raises(
        SimulatedFailure
    ):
        replay_quarantine(lake, late_masters, SECOND_RUN)
    replay_quarantine(lake, late_masters, SECOND_RUN)
    _assert_released_from_quarantine(lake)
