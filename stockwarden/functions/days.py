"""Conversions between timestamps and UTC dates, independent of the session time zone."""

SECONDS_PER_DAY = 86_400


def utc_date(instant: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return (
        f"date_from_unix_date(int(floor(unix_seconds({instant}) / {SECONDS_PER_DAY})))"
    )


def utc_midnight(date_expr: str) -> str:
    """Return a SQL expression for the timestamp at 00:00 UTC on a date."""
    return f"timestamp_seconds(unix_date({date_expr}) * {SECONDS_PER_DAY}L)"


LANDING_DATE = utc_date("landed_at")

# Days from a stock report's event date to its landing date; negative for future-dated reports.
LANDING_LAG = f"datediff({LANDING_DATE}, event_date)"
