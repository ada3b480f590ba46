"""Lossless reading and writing of CSV files, with columns matched by header name.

A lightweight parallel scan detects each file's header, line ending and multiline values. Files
with the same layout are then parsed together. Only files that actually contain multiline values
have to be read by a single task.
"""

import csv
import re
from datetime import datetime
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    collect_set,
    min_by,
    regexp_extract,
    when,
)

from stockwarden.functions.text import BYTE_ORDER_MARK
from stockwarden.sources.feeds import filter_by_landing_time, create_empty_df
from stockwarden.sources.schemas import QUARANTINE_COLUMNS, AUDIT_COLUMNS, Table, to_ddl

# Escape quotes by doubling them rather than with a backslash, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches zero or more complete fields followed by an unterminated quoted field.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?+,)*+"(?:[^"]++|"")*+\z'
)

# Column names used internally by loads, and names that SQL would parse as literals.
_RESERVED_COLUMNS = {
    *AUDIT_COLUMNS,
    *QUARANTINE_COLUMNS,
    "landed_at",
    "failures",
    "merge_action",
}
_RESERVED_COLUMNS |= {"null", "true", "false"}


class MissingColumns(ValueError):
    """Raised when a file lacks a column required for casting or validation."""


def read_csv(
    spark: SparkSession, path: str, table: Table, landed_after: datetime | None = None
) -> DataFrame:
    """Read a CSV file or folder as a feed, using file modification time as the landing time.

    Columns may appear in any order. Id and non-string columns are required; other declared columns
    are null if missing. Undeclared columns are appended as strings with snake_case names, prefixed
    with `extra_` on a name collision.
    """
    layout_groups = _group_by_layout(spark, path, landed_after)
    dfs = [_read_layout_group(spark, group, table) for group in layout_groups]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, dfs, create_empty_df(spark, table.feed_columns))


def write_csv(
    rows: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = 1_000_000
) -> None:
    """Write a folder of CSV files with headers. All values round-trip through `read_csv`."""
    rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).mode(mode).csv(
        path
    )


def _group_by_layout(
    spark: SparkSession, path: str, landed_after: datetime | None
) -> list[Row]:
    """Group file `paths` by `header` and the multiline flag `breaks`.

    The collected result is no larger than the file listing that Spark already holds.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "value",
        "_metadata.file_path",
        "_metadata.file_modification_time AS landed_at",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
    )
    line = col("value")
    has_unclosed_quote = line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    has_bare_cr = line.contains("\r") & line.rlike("(?s)\r.")
    lines_by_file = filter_by_landing_time(lines, landed_after, None).groupBy(
        "file_path"
    )
    file_layouts = lines_by_file.agg(
        min_by(line, when(~line.isin("", "\r"), col("place"))).alias("header"),
        # collect_set makes Spark use hash aggregation; a plain max would sort all lines.
        array_max(collect_set(has_unclosed_quote | has_bare_cr)).alias("breaks"),
    )
    header = regexp_extract("header", "(?s)[^\r]*(\r.?)?", 0).alias("header")
    layout_groups = (
        file_layouts.dropna()
        .groupBy(header, "breaks")
        .agg(collect_list("file_path").alias("paths"))
    )
    return sorted(layout_groups.collect())


def _read_layout_group(spark: SparkSession, group: Row, table: Table) -> DataFrame:
    header_line, carriage_return, remainder = group.header.removeprefix(
        BYTE_ORDER_MARK
    ).partition("\r")
    names = _column_names(next(csv.reader([header_line])), table)
    required = (
        name
        for name, dtype in table.columns.items()
        if dtype != "string" or "_id" in name
    )
    if missing := [name for name in required if name not in names]:
        raise MissingColumns(
            f"{group.paths[0]} lacks the columns {', '.join(missing)}."
        )

    line_sep = "\r" if remainder else f"{carriage_return}\n"
    multiline_options = {"multiLine": True, "lineSep": line_sep} if group.breaks else {}
    reader = spark.read.options(**_CSV_OPTIONS, **multiline_options).schema(
        to_ddl(dict.fromkeys(names, "string"))
    )
    df = reader.csv(
        [re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", unquote(path)) for path in group.paths]
    )
    landing_time_exprs = (
        ["_metadata.file_modification_time AS landed_at"]
        if table.has_landing_time
        else []
    )
    return df.selectExpr("*", *landing_time_exprs)


def _column_names(headers: list[str], table: Table) -> list[str]:
    names: list[str] = []
    for header in headers:
        name = "_".join(re.findall("[a-z0-9]+", header.lower()))
        while not name.isidentifier() or name in {
            *names,
            *_RESERVED_COLUMNS,
            *table.month_columns,
        }:
            name = f"extra_{name}"
        names.append(name)
    return names
