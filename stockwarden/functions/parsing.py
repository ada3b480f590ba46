"""SQL expressions that parse raw strings into typed values.

Unparseable values become null instead of failing the job, regardless of ANSI mode. Each
function takes and returns Spark SQL strings, so the results compose with rule conditions.
"""

import re
from itertools import product

# Values parsed as true in a flag column, ignoring case and surrounding spaces.
TRUE_VALUES = ("1", "true", "yes", "y")


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def as_text(value: str) -> str:
    """Convert empty strings to null, like empty CSV fields, and leave other values unchanged."""
    return f"nullif({value}, '')"


def as_number(value: str) -> str:
    """Parse a decimal string as a finite double."""
    # Modulo infinity preserves finite numbers and turns infinities into NaN, so the string is
    # parsed only once. Adding zero normalises -0 to 0.
    return f"nanvl(try_cast({value} AS double) % double('inf') + 0D, NULL)"


def as_date(value: str) -> str:
    """Parse a valid year-month-day string as a date, ignoring any trailing time component."""
    # A plain cast would also accept dates without a day, year 0 and years over four digits.
    trimmed = f"trim({value})"
    is_full_date = f"substr({trimmed}, 5, 1) = '-' AND {trimmed} >= '0001' AND octet_length({trimmed}) >= 8"
    return f"if({is_full_date}, try_cast({value} AS date), NULL)"


def _case_variants(word: str) -> set[str]:
    return set(map("".join, product(*zip(word.lower(), word.upper(), strict=True))))


def as_flag(value: str) -> str:
    """Parse a boolean flag: null if null or empty, true if in `TRUE_VALUES`, otherwise false."""
    # Listing all case variants avoids `lower`, whose first call stalls an executor for seconds.
    variants = sorted(
        variant for word in TRUE_VALUES for variant in _case_variants(word)
    )
    return f"(trim({as_text(value)}) IN {tuple(variants)})"


def is_blank(value: str) -> str:
    """Check whether a string is null, empty or only spaces."""
    return f"({value} IS NULL OR trim({value}) = '')"


def has_status(*statuses: str) -> str:
    """Check whether `status` is one of `statuses`, ignoring case and surrounding spaces."""
    pattern = rf"(?i)\A *({'|'.join(map(re.escape, statuses))}) *\z"
    return f"coalesce(status RLIKE {literal(pattern)}, false)"


PARSERS = {"string": as_text, "double": as_number, "date": as_date, "boolean": as_flag}
