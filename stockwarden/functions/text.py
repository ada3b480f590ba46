"""Expressions for parsing individual CSV lines whose schema varies between rows."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# Every character with the Unicode White_Space property. Python also treats the four information
# separators (1C to 1F) as whitespace, but Unicode does not.
WHITE_SPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches a comma followed by a complete quoted field or everything up to the next comma.
# Possessive quantifiers prevent backtracking and stack overflows on very long fields.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?![^,])|[^,]*+)'


def split_csv_line(line: Column) -> Column:
    """Split a CSV line on commas outside quotes and unquote each field."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def strip_whitespace(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes plain spaces."""
    return btrim(column, lit(WHITE_SPACE))


def snake_case(heading: Column) -> Column:
    """Convert a column header to snake_case by joining its lowercased ASCII alphanumeric runs."""
    return array_join(regexp_extract_all(lower(heading), lit("[a-z0-9]+"), 0), "_")
