"""End-to-end tests that run CLI commands in sequence, as an operator would."""

import logging
from pathlib import Path

import pytest

from stockwarden import cli
from stockwarden.reports import queries as reports_of
from stockwarden.sources.schemas import FACTS, INVENTORY, MASTERS, PRODUCT_UPDATES
from tests import feeds
from tests.feeds import product, report, write_csv_feed
from tests.helpers import values


@pytest.fixture
def stockwarden(spark):
    return lambda *argv: cli.run_command(spark, cli.parse_args(list(map(str, argv))))


@pytest.fixture
def csv_input(tmp_path) -> Path:
    tables = feeds.masters() | {
        "inventory_daily": [report(), report(store="S2", product="P2")],
        "product_updates": [product("P9")],
    }
    for table in (*FACTS, *MASTERS, PRODUCT_UPDATES):
        write_csv_feed(
            tmp_path / f"input/{table.name}.csv", table, tables.get(table.name, [])
        )
    return tmp_path / "input"


def test_load_correct_publish_and_query_end_to_end(
    spark, stockwarden, csv_input, tmp_path, caplog
):
    write_csv_feed(
        csv_input / "resent.csv", INVENTORY, [report(), report(product="P9")]
    )
    write_csv_feed(csv_input / "corrected.csv", INVENTORY, [report(sold=10)])
    lake_args = ("--lake", tmp_path / "lake")
    io_args = ("--input", csv_input, *lake_args)
    query_args = ("--save-to", tmp_path / "answer", "--with", "as_of=2024-03-02")
    commands = [
        ("check", "--input", csv_input),
        ("load", *io_args, "--run-id", "first"),
        ("record-history", *lake_args),
        ("load", *io_args, "--run-id", "second", "--inventory-file", "resent.csv"),
        ("record-history", *lake_args),
        ("upsert-products", *io_args),
        ("replay", *lake_args, "--run-id", "third"),
        (
            "upsert-inventory",
            *io_args,
            "--run-id",
            "fourth",
            "--inventory-file",
            "corrected.csv",
        ),
        ("compact", *lake_args),
        ("reconcile", *io_args, "--output", tmp_path / "report"),
        ("monitor", *lake_args, "--output", tmp_path / "report"),
        (
            "drill",
            *lake_args,
            "--output",
            tmp_path / "drill",
            "--run-day",
            "2024-03-02",
        ),
        ("publish", *lake_args, "--prefix", "operated"),
        (
            "dashboards",
            *lake_args,
            "--run-id",
            "fourth",
            "--output",
            tmp_path / "dashboards",
        ),
        ("query", "dataset_freshness_status", "--data", tmp_path / "lake", *query_args),
    ]
    for command in commands:
        assert stockwarden(*command) == 0

    quality_alert, catalog_warning = [
        record.message for record in caplog.records if record.levelno == logging.WARNING
    ]
    assert "catalog.sql" in catalog_warning
    trend_df = spark.read.parquet(str(tmp_path / "report/quality_score_trend"))
    assert values(trend_df, "ingest_run_id") == ["first"] * 3 + ["second"] * 3
    assert (
        "product_id_exists_in_products" in quality_alert
        and "new_failure" in quality_alert
    )
    curated_rows = values(
        spark.table("operated_curated.inventory_daily"), "product_id", "ingest_run_id"
    )
    assert curated_rows == [("P1", "fourth"), ("P9", "third")]
    headline_df = spark.read.parquet(str(tmp_path / "dashboards/inventory/headline"))
    assert values(headline_df, "avg_stockout_rate") == [0.5]
    assert values(spark.read.parquet(str(tmp_path / "answer")), "freshness_status") == [
        "Fresh"
    ]


def test_incremental_load_replay_and_full_load_share_one_lake(
    spark, stockwarden, raw_zone, tmp_path
):
    reports = [report(stock=3), report("2024-03-02", price="0")]
    lake_root = str(tmp_path / "lake")
    inventory_dir = raw_zone(inventory_daily=reports)
    lake_args = ("--lake", lake_root)
    orders_dir = raw_zone(purchase_orders=[feeds.order()])
    stockwarden(
        "load-new",
        "--input",
        inventory_dir,
        "--format",
        "parquet",
        *lake_args,
        "--run-id",
        "first",
    )
    stockwarden("replay", *lake_args, "--run-id", "second")
    stockwarden(
        "load",
        "--input",
        orders_dir,
        "--format",
        "parquet",
        *lake_args,
        "--run-id",
        "third",
    )

    assert reports_of.quarantine_summary(spark, lake_root).collect() == [
        ("inventory_daily", "price_positive", 1)
    ]
    query_low_stock = reports_of.products_below_reorder_threshold
    assert (
        query_low_stock(spark, lake_root).collect()
        == query_low_stock(spark, inventory_dir).collect()
        != []
    )
    assert spark.read.parquet(f"{lake_root}/curated/purchase_orders").count() == 1


def test_replay_raises_when_master_table_is_missing(stockwarden, tmp_path):
    with pytest.raises(FileNotFoundError, match="No load has stored"):
        stockwarden("replay", "--lake", tmp_path, "--run-id", "first")


def test_load_fails_before_writing_when_column_is_missing(
    stockwarden, csv_input, tmp_path
):
    (csv_input / "shipments.csv").write_text("shipment_id\nH1")
    assert (
        stockwarden(
            "load", "--input", csv_input, "--lake", tmp_path / "a", "--run-id", "b"
        )
        == 1
    )
    assert not (tmp_path / "a").exists()


def test_prepared_exports_load_into_custom_zone_paths(
    spark, stockwarden, csv_input, tmp_path
):
    export_csv = f"{feeds.HEADER}\r\n2023-07-01,S7,P1,Toys,North,9,2,0,2,1.5,0,1\r\n"
    (tmp_path / "till.csv").write_text(export_csv, encoding="utf-8-sig")
    exports_glob = tmp_path / "*.csv"
    prepared_dir = tmp_path / "prepared"
    io_args = (
        "--input",
        csv_input,
        "--exports",
        exports_glob,
        "--output",
        prepared_dir,
    )
    stockwarden("prepare", *io_args)
    assert (prepared_dir / "purchase_orders.csv").exists()

    zone_args = [
        f"--{zone}={tmp_path / zone}" for zone in ("curated", "quarantine", "results")
    ]
    stockwarden("load-exports", *io_args, *zone_args, "--run-id", "first")
    orders_df = spark.read.parquet(str(tmp_path / "curated/purchase_orders"))
    assert values(orders_df, "po_id", "store_id", "order_qty") == [
        ("PO00000001", "S7", 28)
    ]
    assert spark.read.parquet(str(tmp_path / "results/rule_results")).count() == 24


def test_prepare_refuses_to_overwrite_input_master_tables(stockwarden, csv_input):
    with pytest.raises(ValueError, match="its own input"):
        stockwarden(
            "prepare",
            "--input",
            csv_input,
            "--exports",
            csv_input,
            "--output",
            csv_input,
        )


def test_parquet_feeds_support_incremental_and_streaming_loads(
    spark, stockwarden, raw_zone, tmp_path
):
    source_args = (
        "--input",
        raw_zone(inventory_daily=[report()]),
        "--format",
        "parquet",
    )
    stockwarden(
        "load-new", *source_args, "--lake", tmp_path / "lake", "--run-id", "first"
    )
    assert (
        spark.read.parquet(str(tmp_path / "lake/curated/inventory_daily")).count() == 1
    )

    landing_file = tmp_path / "landing/inventory_daily.parquet/new.parquet"
    feeds.write_feed(landing_file, INVENTORY.name, [report()])
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("landing", "output", "checkpoint")
    ]
    stockwarden("stream", "routing", *source_args, *path_args)
    assert spark.read.parquet(str(tmp_path / "output/curated")).count() == 1


def test_failed_check_returns_nonzero_exit_code(stockwarden, csv_input, caplog):
    write_csv_feed(csv_input / "inventory_daily.csv", INVENTORY, [report()])
    assert stockwarden("check", "--input", csv_input) == 1
    assert '"child_table":"stores"' in caplog.text


@pytest.mark.parametrize(
    "argv",
    [
        [],
        ["replay", "--run-id", "first", "--curated", "a"],
        ["query", "no", "--data", "a"],
    ],
)
def test_invalid_arguments_exit_with_usage_message(argv, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.parse_args(argv)
    assert "usage: stockwarden" in capsys.readouterr().err
