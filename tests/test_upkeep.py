"""Tests for maintenance jobs: compaction, fault injection and reconciliation."""

from collections import Counter
from datetime import date

import pytest

from stockwarden.plans import compaction, control_totals, load, queries
from stockwarden.plans.drill import DUPLICATE_FAULT, FAULT_TYPES, run_fault_injection
from stockwarden.quality.curated import CuratedTables
from stockwarden.run import AS_OF, FIRST_RUN
from stockwarden.sources.schemas import INVENTORY
from stockwarden.sources.stored import StoredTable
from tests.feeds import report
from tests.helpers import (
    SimulatedFailure,
    crosscheck_rows,
    data_files,
    stopping_at,
    values,
)


@pytest.fixture
def fragmented(spark, tmp_path) -> StoredTable:
    """Create a table with two 12-file partitions, a 1-file partition and an undeclared column."""
    month_expr = "CASE WHEN id < 5 THEN 3 WHEN id % 9 > 0 THEN 1 END AS month"
    df = spark.range(0, 24_000, numPartitions=12).selectExpr(
        "*", "sha1(string(id)) note", month_expr
    )
    df.write.parquet(str(tmp_path / "table"), partitionBy="month")
    return StoredTable(
        spark, str(tmp_path / "table"), {"id": "bigint", "month": "int"}, ("month",)
    )


def _read_all_parquet_rows(table: StoredTable) -> list:
    return values(table.spark.read.parquet(table.path), "id", "note", "month")


def test_compaction_respects_target_file_size_and_is_idempotent(fragmented):
    rows_before = _read_all_parquet_rows(fragmented)
    march_files = data_files(f"{fragmented.path}/month=3")
    assert len(compaction.compact(fragmented, target_bytes=400_000)) == 2
    file_counts_df = compaction.file_counts(fragmented)
    assert values(file_counts_df, "month", "files") == [(None, 1), (1, 3), (3, 1)]
    assert all(file.stat().st_size <= 400_000 for file in data_files(fragmented.path))
    assert _read_all_parquet_rows(
        fragmented
    ) == rows_before and march_files <= data_files(fragmented.path)
    assert compaction.compact(fragmented, target_bytes=400_000) == set()


def test_next_compaction_recovers_interrupted_compaction(fragmented):
    rows_before = _read_all_parquet_rows(fragmented)
    with stopping_at(fragmented.path, "part"), pytest.raises(SimulatedFailure):
        compaction.compact(fragmented)
    compaction.compact(fragmented)
    assert (
        _read_all_parquet_rows(fragmented) == rows_before
        and len(data_files(fragmented.path)) == 3
    )


def test_staged_data_that_fails_validation_is_not_published(fragmented):
    def fail_validation(_staged):
        raise SimulatedFailure

    with pytest.raises(SimulatedFailure):
        fragmented.journal.commit(
            fragmented.read().limit(1), "label", pytest.fail, fail_validation
        )
    fragmented.journal.recover(pytest.fail)


def test_fault_injection_produces_expected_counts_and_failure_reasons(
    spark, small_feeds
):
    reports = crosscheck_rows(small_feeds, "passed_inventory")
    clean_by_key = {tuple(row.values())[:3]: row for row in reports}
    faults = queries.bad_record_drill(spark, small_feeds, rate=0.3).collect()
    target_count = int(len(clean_by_key) * 0.3)
    counts = dict.fromkeys(FAULT_TYPES, target_count // 6) | {
        DUPLICATE_FAULT: max(target_count % 6, 1)
    }
    expected_faults = [
        (issue, i + 1) for issue, count in counts.items() for i in range(count)
    ]
    assert sorted(row[:2] for row in faults) == sorted(expected_faults)

    issue_by_key = {
        row[2:5]: row.issue for row in faults if row.issue != DUPLICATE_FAULT
    }
    assert len(issue_by_key) == target_count // 6 * 6

    def apply_fault(key: tuple) -> dict:
        row, (column, _sql) = clean_by_key[key], FAULT_TYPES.get(
            issue_by_key.get(key), ("nothing", "")
        )
        if INVENTORY.columns.get(column) == "double":
            return row | {column: -1 if row[column] is None else -abs(row[column])}
        return row | {column: date(2024, 8, 15) if column == "event_date" else None}

    source_keys = [
        *clean_by_key,
        *(row[2:5] for row in faults if row.issue == DUPLICATE_FAULT),
    ]
    key_counts = Counter(tuple(apply_fault(key).values())[:3] for key in source_keys)
    for fault in faults:
        row = apply_fault(fault[2:5])
        stock = row["inventory_on_hand"]
        sold = row["units_sold"]
        closing_stock = None if None in (stock, sold) else stock - sold
        violations = {
            "product_id_not_null": row["product_id"] is None,
            "store_id_not_null": row["store_id"] is None,
            "inventory_on_hand_non_negative": (stock or 0) < 0,
            "units_sold_non_negative": (sold or 0) < 0,
            "price_positive": (row["price"] or 1) < 0,
            "duplicate_logical_key": key_counts[tuple(row.values())[:3]] > 1,
            "available_stock_matches_formula": closing_stock is not None
            and row["available_stock"] not in (None, closing_stock),
            "stockout_flag_matches_formula": closing_stock is not None
            and row["stockout_flag"] not in (None, closing_stock <= 0),
            "product_id_exists_in_products": row["product_id"] is None,
            "store_id_exists_in_stores": row["store_id"] is None,
        }
        assert fault.failure_reason == "; ".join(filter(violations.get, violations))


def test_fault_injection_is_deterministic_and_limited_by_input_size(
    spark, raw_zone, tmp_path
):
    tables = CuratedTables.open(
        spark, raw_zone(inventory_daily=[report(), report("2024-03-02")])
    )

    def inject_faults(df, rate=0.02):
        return sorted(
            run_fault_injection(
                df, tables.rows, str(tmp_path), AS_OF, rate, 5
            ).collect()
        )

    faults = inject_faults(tables.inventory)
    assert [row.issue for row in faults] == [
        DUPLICATE_FAULT,
        "null_product_id",
        "null_store_id",
    ]
    assert spark.read.parquet(str(tmp_path / "caught_rows")).count() == 3
    assert values(spark.read.json(str(tmp_path / "issue_counts.json")), "count") == [
        1,
        1,
        1,
    ]
    assert inject_faults(tables.inventory.repartition(2)) == faults
    assert inject_faults(tables.inventory.limit(0)) == []
    with pytest.raises(ValueError, match="rate"):
        inject_faults(tables.inventory, rate=0.6)


def test_reconciliation_matches_duplicates_one_to_one(deliver, lake):
    duplicate = report("2024-03-02", price=None)
    replaced = report("2024-03-03")
    loaded = deliver(
        inventory_daily=[report(), duplicate, duplicate, replaced, report("2024-04-01")]
    )
    load.load_fact(loaded, INVENTORY, lake, FIRST_RUN)
    source = deliver(
        inventory_daily=[
            report(),
            report(),
            *[duplicate] * 3,
            replaced | {"price": "1"},
        ]
    )
    monthly_totals_df = control_totals.reconcile(lake, source.typed(INVENTORY))
    assert monthly_totals_df.collect() == [(2024, 3, 6, 1, 2, 3, 1)]
