"""Normalise POS exports with different headers into inventory rows with a single schema.

Each file's header is mapped to field positions, which are joined to its lines. This parses all
layouts in one job and keeps the lines of a large file distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, ltrim, transform

from stockwarden.functions.parsing import PARSERS
from stockwarden.functions.text import (
    BYTE_ORDER_MARK,
    split_csv_line,
    snake_case,
    strip_whitespace,
)
from stockwarden.operators.rows import aggregate_by
from stockwarden.operators.skew import skew_aware_join
from stockwarden.sources.schemas import INVENTORY
from stockwarden.sources.scratch import materialize

# Alternative column names used by POS systems, and the fallback columns for
# promotion_flag in priority order.
HEADING_ALIASES = {"date": "event_date", "inventory_level": "inventory_on_hand"}
PROMOTION_HEADINGS = (
    "promotion",
    "holiday_promotion",
    "holiday_or_promotion",
    "holiday",
    "promo",
)

_DERIVED = {
    "available_stock": "inventory_on_hand - units_sold",
    "stockout_flag": "coalesce(inventory_on_hand - units_sold <= 0, false)",
}
REQUIRED_COLUMNS = {
    name: dtype for name, dtype in INVENTORY.columns.items() if name not in _DERIVED
}


def read_layouts(lines: DataFrame) -> DataFrame:
    """Parse each file's header into standard column names and field positions.

    The result is materialized so that its actual size determines whether it is broadcast.
    """
    file_columns = [name for name in ("file_id", "file_path") if name in lines.columns]
    headers = aggregate_by(
        lines, file_columns, header_no="min(line_no)", text="min_by(line, line_no)"
    )
    headings = transform(
        split_csv_line(ltrim("text", lit(BYTE_ORDER_MARK))), snake_case
    )
    aliases = " ".join(
        f"WHEN '{old}' THEN '{new}'" for old, new in HEADING_ALIASES.items()
    )
    rename_sql = (
        f"CASE heading {aliases} WHEN promotion THEN 'promotion_flag' ELSE heading END"
    )
    promotions_sql = (
        f"array_intersect(array{('promotion_flag', *PROMOTION_HEADINGS)}, headings)"
    )
    missing_sql = f"array_except(array{tuple(sorted(REQUIRED_COLUMNS))}, names)"
    return materialize(
        headers.withColumn("headings", headings)
        .selectExpr("*", f"get({promotions_sql}, 0) AS promotion")
        .selectExpr("*", f"transform(headings, heading -> {rename_sql}) AS names")
        .selectExpr(
            *file_columns,
            "header_no",
            "array_join(names, ',') AS column_names",
            f"nullif(array_join({missing_sql}, ','), '') AS missing_columns",
            *(
                f"int(array_position(names, '{name}')) AS {name}_at"
                for name in REQUIRED_COLUMNS
            ),
        )
    )


def parse_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Split each non-empty data line once and cast its required fields.

    The result feeds both normalisation and file validation. A line is `usable` if its
    file has all required columns.
    """
    split_lines = lines.filter("line <> ''").withColumn(
        "fields", split_csv_line(col("line"))
    )
    field_exprs = [f"get(fields, {name}_at - 1) AS {name}" for name in REQUIRED_COLUMNS]
    trim_columns = [
        name
        for name, dtype in REQUIRED_COLUMNS.items()
        if dtype in ("string", "boolean")
    ]
    cast_exprs = [
        f"{PARSERS[dtype](name)} AS {name}" for name, dtype in REQUIRED_COLUMNS.items()
    ]
    return (
        skew_aware_join(split_lines, layouts, ["file_id"], "inner", probe=lines)
        .filter("line_no > header_no")
        .selectExpr(
            "file_id", "line_no", "missing_columns IS NULL AS usable", *field_exprs
        )
        .withColumns({name: strip_whitespace(name) for name in trim_columns})
        .selectExpr("file_id", "line_no", "usable", *cast_exprs)
    )


def check_files(parsed: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return each file's validation status: `ok`, `missing_columns` or `no_dates`."""
    line_counts = aggregate_by(
        parsed, ["file_id"], data_lines="count(*)", dated_lines="count(event_date)"
    )
    return layouts.join(line_counts, "file_id", "left").selectExpr(
        "file_id",
        "column_names",
        "missing_columns",
        "coalesce(data_lines, 0) AS data_lines",
        """CASE
            WHEN missing_columns IS NOT NULL THEN 'missing_columns'
            WHEN dated_lines > 0 THEN 'ok'
            ELSE 'no_dates'
        END AS status""",
    )


def normalize(parsed: DataFrame) -> DataFrame:
    """Return typed inventory rows from usable files, adding available stock and a stockout flag.

    Rows missing a date, store or product are dropped, so a file with no dates yields no rows.
    """
    return (
        parsed.filter("usable")
        .drop("usable")
        .dropna(subset=list(INVENTORY.key))
        .fillna(False, ["promotion_flag"])
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in _DERIVED.items()))
    )
