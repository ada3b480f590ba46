"""Data profiling: column and table statistics, price outliers and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lit, struct, when

from stockwarden.functions.parsing import PARSERS
from stockwarden.operators.ordered import exact_median
from stockwarden.operators.rows import aggregate_by, union_all
from stockwarden.operators.skew import skew_aware_join
from stockwarden.sources.schemas import INVENTORY, Table, TableProvider
from stockwarden.sources.scratch import materialize

# Upper bounds of the daily sales bins. Larger values and nulls each get an additional bin.
SALES_BIN_LIMITS = (0, 5, 10, 20, 50)
BIN_SMOOTHING = 0.5

QUANTILE_MEASURES = ("inventory_on_hand", "units_sold", "price")
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def column_profile(raw_df: DataFrame, table: Table) -> DataFrame:
    """Profile each raw column, including how many values silently become null when parsed.

    Raw values are counted per column in one pass, so only distinct ones are parsed and shuffled.
    """
    column_types = list(table.columns.values())
    cells = raw_df.selectExpr(
        f"posexplode(array({', '.join(table.columns)})) AS (position, text)"
    )
    zero_counts = raw_df.sparkSession.range(
        len(column_types), numPartitions=1
    ).selectExpr("int(id) AS position", "string(NULL) AS text", "0L AS count")
    raw_counts = cells.groupBy("position", "text").count().unionByName(zero_counts)
    parse_cases_sql = " ".join(
        f"WHEN {position} THEN string({PARSERS[column_type]('text')})"
        for position, column_type in enumerate(column_types)
    )
    parsed_counts = aggregate_by(
        raw_counts.selectExpr("*", f"CASE position {parse_cases_sql} END AS value"),
        ["position", "value"],
        cells="sum(count)",
        empty_cells="sum(if(text <> '', 0, count))",
    ).withColumns(
        {
            "column_name": lit(list(table.columns))[col("position")],
            "number": when(
                lit(column_types)[col("position")] == "double", expr("double(value)")
            ),
        }
    )
    return aggregate_by(
        parsed_counts,
        ["column_name"],
        row_count="sum(cells)",
        null_rows="sum(empty_cells)",
        unreadable_rows="sum(if(value IS NULL, cells - empty_cells, 0))",
        distinct_values="count(value)",
        min_value="min(number)",
        max_value="max(number)",
        mean_value="sum(number * cells) / sum(cells) FILTER (WHERE number IS NOT NULL)",
    )


def table_profile(get_typed: TableProvider, tables: Sequence[Table]) -> DataFrame:
    """Return each table's row count, distinct key count and date range."""
    return union_all(
        aggregate_by(
            get_typed(table).selectExpr(
                *table.key, f"{table.dated_by or 'date(NULL)'} AS day"
            ),
            table.key,
            copies="count(*)",
            first_day="min(day)",
            last_day="max(day)",
        ).selectExpr(
            f"'{table.name}' AS table_name",
            "coalesce(sum(copies), 0) AS row_count",
            "count(*) AS distinct_keys",
            "min(first_day) AS earliest_date",
            "max(last_day) AS latest_date",
        )
        for table in tables
    )


def price_outliers(inventory: DataFrame, factor: float = 5.0) -> DataFrame:
    """List curated reports priced over `factor` times above or below their product's median."""
    prices = materialize(
        inventory.filter("price IS NOT NULL").select(*INVENTORY.key, "price")
    )
    medians = materialize(exact_median(prices, ["product_id"], "price", "median_price"))
    price_ratios = skew_aware_join(prices, medians, ["product_id"]).selectExpr(
        *prices.columns,
        "median_price",
        "try_divide(price, median_price) AS price_ratio",
    )
    return price_ratios.filter(~col("price_ratio").between(1 / factor, factor))


def sales_drift(inventory: DataFrame) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of daily sales by category."""
    bin_count = len(SALES_BIN_LIMITS) + 2
    limits_exceeded_sql = " + ".join(
        f"int(units_sold > {limit})" for limit in SALES_BIN_LIMITS
    )
    binned_df = inventory.filter("category IS NOT NULL").selectExpr(
        "category",
        "trunc(event_date, 'month') AS month_start",
        f"coalesce(1 + {limits_exceeded_sql}, 0) AS bin",
    )
    shares_sql = ", ".join(
        f"(count_if(bin = {bin_index}) + {BIN_SMOOTHING}D) / (count(*) + {BIN_SMOOTHING * bin_count}D)"
        for bin_index in range(bin_count)
    )
    monthly_df = aggregate_by(
        binned_df,
        ["category", "month_start"],
        row_count="count(*)",
        shares=f"array({shares_sql})",
    )
    month_stats = struct("month_start", "row_count", "shares")
    previous_stats = lag(month_stats).over(
        Window.partitionBy("category").orderBy("month_start")
    )
    psi_terms_sql = "zip_with(shares, previous.shares, (p, q) -> (p - q) * ln(p / q))"
    return (
        monthly_df.withColumn("previous", previous_stats)
        .filter("previous.month_start = add_months(month_start, -1)")
        .selectExpr(
            "category",
            "month_start",
            "row_count",
            "previous.row_count AS previous_row_count",
            f"aggregate({psi_terms_sql}, 0D, (total, term) -> total + term) AS drift_index",
        )
    )


def category_quantiles(inventory: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate percentiles of stock, sales and price per category using mergeable sketches."""
    percentiles_sql = f"array{tuple(QUANTILES.values())}"
    summaries_sql = ", ".join(
        f"struct('{name}' AS measure, count({name}) AS value_count, min({name}) AS min_value,"
        f" max({name}) AS max_value,"
        f" percentile_approx({name}, {percentiles_sql}, {round(1 / rank_error)}) AS quantiles)"
        for name in QUANTILE_MEASURES
    )
    return (
        aggregate_by(inventory, ["category"], summaries=f"array({summaries_sql})")
        .selectExpr("category", "inline(summaries)")
        .filter("value_count > 0")
        .selectExpr(
            "*", *(f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES))
        )
        .drop("quantiles")
    )
