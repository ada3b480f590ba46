"""Tests for parsing raw strings into typed values, with null for unparseable input."""

import csv
import io
import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, expr, lit

from stockwarden.functions import parsing, text
from stockwarden.functions.days import utc_date, utc_midnight

UNPARSEABLE_NUMBERS = (
    None,
    "",
    "  ",
    "n/a",
    "1,204",
    "5%",
    "-",
    "NaN",
    "-Infinity",
    "1e400",
)
UNPARSEABLE_DATES = (
    None,
    "",
    "2023-02-29",
    "2024-13-01",
    "0000-00-00",
    "17/03/2024",
    "20245-06-01",
)


def _read(spark, expression, raw_values):
    df = spark.createDataFrame([(value,) for value in raw_values], "raw string")
    return dict(df.select("raw", expression).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parser", "readings"),
    [
        (parsing.as_text, {None: None, "": None, " a ": " a "}),
        (
            parsing.as_number,
            {" 7 ": 7.0, "+2.50": 2.5, "-.5": -0.5, "3.": 3.0, "2E1": 20.0},
        ),
        (parsing.as_number, dict.fromkeys(UNPARSEABLE_NUMBERS)),
        (
            parsing.as_date,
            dict.fromkeys(("2024-03-05", " 2024-3-5 "), date(2024, 3, 5)),
        ),
        (
            parsing.as_date,
            dict.fromkeys(("2024-2-29T23:59", "2024-02-29 late"), date(2024, 2, 29)),
        ),
        (parsing.as_date, dict.fromkeys(UNPARSEABLE_DATES)),
        (parsing.as_flag, dict.fromkeys(("1", "TRUE", " Yes ", "y"), True)),
        (parsing.as_flag, {None: None, "": None}),
        (parsing.as_flag, dict.fromkeys(("0", "1.0", "maybe", " "), False)),
        (parsing.is_blank, {None: True, "  ": True, "\t": False, " a": False}),
    ],
)
def test_parses_strings_in_both_ansi_modes(spark, ansi, parser, readings):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert _read(session, expr(parser("raw")), readings) == readings


def test_has_status_matches_full_string_case_insensitively(spark):
    expected = {
        " OPEN ": True,
        "Delayed": True,
        "reopened": False,
        "open\n": False,
        None: False,
    }
    df = spark.createDataFrame([(status,) for status in expected], "status string")
    result_df = df.selectExpr("status", parsing.has_status("open", "delayed"))
    assert dict(result_df.collect()) == expected


def test_as_number_normalizes_negative_zero(spark):
    (zero,) = _read(spark, expr(parsing.as_number("raw")), ["-0"]).values()
    assert math.copysign(1, zero) == 1


def test_literal_escapes_quotes_and_backslashes(spark):
    raw_value = 'it\'s a \\ "path" \\n'
    assert spark.range(1).selectExpr(parsing.literal(raw_value)).first()[0] == raw_value


def test_utc_helpers_ignore_session_time_zone(spark):
    instant = lit(datetime(2024, 3, 10, 0, 30, tzinfo=UTC)).alias("instant")
    days_df = spark.range(1).select(instant).selectExpr(f"{utc_date('instant')} AS day")
    day, midnight_epoch = days_df.selectExpr(
        "day", f"unix_seconds({utc_midnight('day')})"
    ).first()
    assert day == date(2024, 3, 10)
    assert midnight_epoch == datetime(2024, 3, 10, tzinfo=UTC).timestamp()


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_csv_line_round_trips_fields(spark, quoting):
    fields = (
        "",
        "plain",
        " padded ",
        "a,b",
        '"',
        '12" pan',
        '",","',
        "back\\",
        "é" * 9000 + ",",
    )
    records = [[first, second, first] for first in fields for second in fields]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = buffer.getvalue().splitlines()
    parsed = _read(spark, text.split_csv_line(col("raw")), lines)
    assert parsed == dict(zip(lines, records, strict=True))


def test_converts_headers_to_snake_case(spark):
    headers = {
        " Store  ID ": "store_id",
        "Holiday/Promotion": "holiday_promotion",
        "__€": "",
    }
    assert _read(spark, text.snake_case(col("raw")), headers) == headers


def test_strips_unicode_whitespace(spark):
    expected = {"\t\xa0S 1　 ": "S 1", "\x1fS1": "\x1fS1"}
    assert _read(spark, text.strip_whitespace("raw"), expected) == expected
