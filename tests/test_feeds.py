"""Test that reading and writing CSV files preserves every value."""

import csv

import pytest

from stockwarden.sources.csv_files import MissingColumns, read_csv, write_csv
from stockwarden.sources.feeds import (
    filter_by_landing_time,
    landing_time_boundaries,
    read_export_files,
    cast_to_schema,
)
from stockwarden.sources.schemas import INVENTORY, ORDERS, STORES, to_ddl
from tests.feeds import landing_timestamp, order, report, write_csv_feed
from tests.helpers import assert_same_rows, values

# Synthetic values that CSV readers are known to corrupt.
EDGE_CASE_VALUES = (
    *(
        None,
        " ",
        " padded ",
        "\t",
        "#hash",
        "null",
        "NULL",
        "\\N",
        "a,b",
        ",",
        "é\U0001f9f8",
    ),
    *('"', '""', '"quoted"', '12" pan', ' "after space"', "back\\", '\\"', "\\\\"),
    *(
        "\n",
        "two\nlines",
        "two\r\nlines",
        "old\rmac",
        "\n\nblank lines\n\n",
        "x" * 100_000,
    ),
    "ends in a return\r",
)
EDGE_CASE_ROWS = [
    (value, "middle", value, None, value) for value in EDGE_CASE_VALUES
] + [(None,) * 5]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    write_csv(
        spark.createDataFrame(EDGE_CASE_ROWS, to_ddl(STORES.columns)),
        str(tmp_path / "stores.csv"),
    )
    df = cast_to_schema(read_csv(spark, str(tmp_path / "stores.csv"), STORES), STORES)
    assert_same_rows(df.collect(), EDGE_CASE_ROWS)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_read_csv_preserves_values_from_external_writer(spark, tmp_path, line_end):
    with open(tmp_path / "stores.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [STORES.columns, *EDGE_CASE_ROWS]
        )
    df = cast_to_schema(read_csv(spark, str(tmp_path / "stores.csv"), STORES), STORES)
    assert_same_rows(df.collect(), EDGE_CASE_ROWS)


@pytest.mark.parametrize("po_id", ["O1", "two\nlines"])
def test_read_csv_sets_landed_at_to_file_modification_time(spark, tmp_path, po_id):
    path = write_csv_feed(tmp_path / "orders.csv", ORDERS, [order(po_id), order("O2")])
    df = read_csv(spark, str(path), ORDERS)
    mtime = int(path.stat().st_mtime)
    assert df.columns == list(ORDERS.feed_columns)
    assert values(df, "status", "unix_seconds(landed_at)") == [("Open", mtime)] * 2


@pytest.mark.parametrize("name", ["Short", '"two\nlines"'])
def test_read_csv_keeps_all_rows_with_bom_and_ragged_lines(spark, tmp_path, name):
    lines = [
        ",".join(STORES.columns),
        f"S1,{name}",
        "S2,Long,North,Metro,2020,surplus",
        ",,,,",
    ]
    (tmp_path / "stores.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    df = read_csv(spark, str(tmp_path / "stores.csv"), STORES)
    assert values(df, "store_id", "opened_date") == [
        (None, None),
        ("S1", None),
        ("S2", "2020"),
    ]


def test_read_csv_parses_each_file_with_its_own_header(spark, tmp_path):
    (tmp_path / "a [1] 5%.csv").write_text(
        "region,Store ID,Note,note,null\nN,S1,one,two,three"
    )
    (tmp_path / "b.csv").write_bytes(b"store_id,store_name\r\nS2,Second\r\n")
    df = read_csv(spark, str(tmp_path), STORES)
    assert df.columns == [*STORES.columns, "note", "extra_note", "extra_null"]
    assert values(df, *df.columns) == [
        ("S1", None, "N", None, None, "one", "two", "three"),
        ("S2", "Second", *[None] * 6),
    ]


def test_read_csv_raises_on_missing_required_column(spark, tmp_path):
    (tmp_path / "stores.csv").write_text(
        "region,store_name,store_type,opened_date\nN,,S1"
    )
    with pytest.raises(MissingColumns, match="store_id"):
        read_csv(spark, str(tmp_path / "stores.csv"), STORES)


def test_file_without_multiline_values_is_split_across_partitions(spark, tmp_path):
    rows = [row for row in EDGE_CASE_ROWS if not {"\n", "\r"} & set(row[0] or "")] * 3
    with open(tmp_path / "stores.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([STORES.columns, *rows])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    df = cast_to_schema(read_csv(session, str(tmp_path / "stores.csv"), STORES), STORES)
    assert len(set(values(df, "spark_partition_id()"))) >= 3
    assert_same_rows(df.collect(), rows)


def test_export_line_order_is_preserved_across_input_splits(spark, tmp_path):
    lines = ["" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 500)]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    (tmp_path / "short.csv").write_text("only line")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")

    df = read_export_files(session, str(tmp_path))
    numbered_lines = values(
        df.filter("endswith(file_path, 'long.csv')"), "line_no", "line"
    )
    assert [line for _line_no, line in numbered_lines] == lines
    assert len(dict(numbered_lines)) == len(lines)
    assert len(set(values(df, "file_id"))) == 2


def test_landing_time_intervals_cover_each_row_exactly_once(deliver):
    landing_times = [
        landing_timestamp("2024-03-01", hours) for hours in (0, 0, 10, 20, 30)
    ]
    raw_df = deliver(
        inventory_daily=[report(landed_at=time) for time in landing_times]
    ).raw(INVENTORY)
    boundaries = landing_time_boundaries(raw_df, 3)
    assert boundaries == landing_times[2:]
    intervals = zip([None, *boundaries[:-1]], boundaries, strict=True)
    assert [
        filter_by_landing_time(raw_df, *interval).count() for interval in intervals
    ] == [3, 1, 1]
    assert landing_time_boundaries(raw_df.limit(0), 3) == []
