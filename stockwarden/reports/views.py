"""The fifteen reporting views.

Each is defined once, as a Spark SQL template in `definitions/`. The same SQL runs over DataFrames
here and is published over catalog tables for SQL users, so the two cannot drift.
"""

from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame

from stockwarden.functions.days import utc_date
from stockwarden.functions.parsing import as_number
from stockwarden.quality.diagnostics import FRESH_DAYS

BUSINESS_VIEWS = (
    "inventory_health",
    "stockout_rate_by_store",
    "stockout_rate_by_category",
    "products_below_reorder_threshold",
    "sales_velocity",
    "inventory_coverage_days",
    "revenue_at_risk",
    "supplier_delay_rate",
)

MONITORING_VIEWS = (
    "latest_dq_status",
    "failed_rules_by_severity",
    "quarantine_summary",
    "quality_score_trend",
    "dataset_freshness_status",
    "row_count_anomaly",
    "row_level_quality_summary",
)

_REORDER_LEVELS = (
    f"SELECT product_id, {as_number('reorder_level')} AS reorder_level,"
    f" {as_number('reorder_quantity')} AS reorder_quantity FROM {{products}}"
)


def get_view_sql(name: str, as_of: date | None = None) -> str:
    """Return a view's SQL with a `{placeholder}` per input. `as_of` defaults to today in UTC."""
    return (
        (files(__package__) / "definitions" / f"{name}.sql")
        .read_text(encoding="utf-8")
        .replace(
            "{as_of}", f"DATE'{as_of}'" if as_of else utc_date("current_timestamp()")
        )
        .replace("{fresh_days}", str(FRESH_DAYS))
        .replace("{reorder_levels}", _REORDER_LEVELS)
    )


def view(name: str, as_of: date | None = None, **inputs: DataFrame) -> DataFrame:
    """Run a view over DataFrames, e.g. `view("sales_velocity", inventory=curated)`."""
    spark = next(iter(inputs.values())).sparkSession
    return spark.sql(get_view_sql(name, as_of), **inputs)
