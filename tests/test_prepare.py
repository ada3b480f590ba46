"""Tests for converting POS exports into loadable files and aborting on integrity violations."""

import json
from datetime import date

import pytest

from stockwarden.plans.prepare import prepare_sources
from stockwarden.preparation import dimensions
from stockwarden.quality.delivery import Delivery
from stockwarden.quality.preflight import IntegrityError
from stockwarden.sources.feeds import read_export_lines
from stockwarden.sources.schemas import (
    INVENTORY,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    STORES,
    SUPPLIERS,
)
from tests.feeds import HEADER, export_file
from tests.helpers import values

EXPORTS = [
    *export_file(
        1,
        HEADER,
        '2023-07-01,\tS1,P1,"Games, Puzzles",North,9,2,0,2,1.125,0,Yes',
        "2023-07-02,S1,P1,,South,50,4,0,2,1.125,0",
        "2023-07-02,S1,P8,Toys,South,3,3",
        "",
        "undated,S1,P1",
    ),
    *export_file(2, "Date,Store ID", "2023-07-01,S2"),
    *export_file(3, HEADER, "undated,S3,P1"),
]


@pytest.fixture
def prepare(spark, raw_zone, tmp_path):
    raw_dir = raw_zone(export_lines=EXPORTS)
    master_dfs = map(Delivery.from_parquet(spark, raw_dir).typed, (PRODUCTS, SUPPLIERS))
    inputs = (read_export_lines(spark, raw_dir), *master_dfs)
    return lambda: prepare_sources(*inputs, str(tmp_path / "prepared"))


def test_prepared_files_load_as_delivery_and_match_summary(spark, prepare, tmp_path):
    assert prepare().collect() == [(2, 3, 1, 2, 2, 0, 0, date(2023, 7, 1))]
    (summary_path,) = (tmp_path / "prepared/summary.json").glob("*.json")
    assert json.loads(summary_path.read_text())["number_of_purchase_orders"] == 2
    rejected_df = spark.read.csv(
        str(tmp_path / "prepared/rejected_files.csv"), header=True
    )
    assert values(rejected_df, "file_id", "status") == [
        ("2", "missing_columns"),
        ("3", "no_dates"),
    ]

    delivery = Delivery.from_csv(spark, str(tmp_path / "prepared"))
    flags = values(
        delivery.curated(INVENTORY), "product_id", "promotion_flag", "stockout_flag"
    )
    assert flags == [("P1", False, False), ("P1", True, False), ("P8", False, True)]
    assert values(delivery.typed(STORES), "store_name", "region") == [
        ("Store S1", "South")
    ]
    assert values(delivery.typed(PRODUCTS), *PRODUCTS.columns) == [
        ("P1", "Product P1", "Games, Puzzles", "1.12", "21", "42", "V1", None),
        ("P8", "Product P8", "Toys", "0.0", "21", "42", None, None),
    ]
    assert values(
        delivery.typed(ORDERS), "po_id", "product_id", "expected_delivery_date"
    ) == [
        ("PO00000001", "P1", date(2023, 7, 4)),
        ("PO00000002", "P8", date(2023, 7, 7)),
    ]
    assert delivery.typed(SHIPMENTS).isEmpty()


def test_integrity_violation_aborts_before_writing(prepare, tmp_path, monkeypatch):
    derive = dimensions.derive_stores
    monkeypatch.setattr(
        dimensions, "derive_stores", lambda df: derive(df).union(derive(df))
    )
    with pytest.raises(IntegrityError, match='"duplicate_count":1'):
        prepare()
    assert not (tmp_path / "prepared").exists()
