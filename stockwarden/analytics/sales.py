"""Sales analytics: rollups, ABC classification, assortment, forecast error and discounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_format, desc, expr

from stockwarden.operators.ordered import with_running_totals
from stockwarden.operators.rows import aggregate_by
from stockwarden.sources.schemas import STORE_PRODUCT_KEY

# A product gets the first class whose cutoff exceeds the revenue share of higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95}

# HyperLogLog (HLL) sketches with 2 ** 14 buckets have a standard error of under 1%.
SKETCH_BITS = 14
_ASSORTMENT_EXPRS = {
    "products_reported": "xxhash64(product_id)",
    "pairs_reported": "xxhash64(store_id, product_id)",
    "pairs_out_of_stock": "if(stockout_flag, xxhash64(store_id, product_id), NULL)",
}
SKETCH_COLUMNS = {"period": "string", "row_count": "bigint"} | dict.fromkeys(
    _ASSORTMENT_EXPRS, "binary"
)


def _with_month_start(inventory: DataFrame) -> DataFrame:
    return inventory.selectExpr("*", "trunc(event_date, 'month') AS month_start")


def build_monthly_rollup(inventory: DataFrame) -> DataFrame:
    """Aggregate sales, stock turn and stockouts by month, region and category, with subtotals."""
    dimensions = ["month_start", "region", "category"]
    # Pre-aggregate to the finest grain so the rollup does not copy every input row once per level.
    pre_aggregated = aggregate_by(
        _with_month_start(inventory),
        dimensions,
        reports="count(*)",
        stockouts="count_if(stockout_flag)",
        sold="sum(units_sold)",
        revenue="sum(units_sold * price)",
        sold_from_stock="sum(units_sold) FILTER (WHERE inventory_on_hand IS NOT NULL)",
        stock="sum(inventory_on_hand) FILTER (WHERE units_sold IS NOT NULL)",
    )
    grains = "array('month_region_category', 'month_region', 'month', 'all')"
    measures = {
        "total_records": "sum(reports)",
        "stockout_rate": "sum(stockouts) / sum(reports)",
        "units_sold": "sum(sold)",
        "gross_revenue": "sum(revenue)",
        "daily_stock_turn": "try_divide(sum(sold_from_stock), sum(stock))",
    }
    rollup = pre_aggregated.rollup(*dimensions).agg(
        expr(f"{grains}[bit_count(grouping_id())] AS grain"),
        *(expr(f"{measure} AS {name}") for name, measure in measures.items()),
    )
    return rollup.select("grain", *dimensions, *measures)


def assign_abc_classes(inventory: DataFrame) -> DataFrame:
    """Rank all products by revenue and assign ABC classes.

    Revenue is summed in integer cents, so ranks and classes do not depend on row order.
    """
    sales = inventory.selectExpr(
        "product_id", "coalesce(units_sold * price * 100, 0) AS cents"
    )
    rounded_half_up = "floor(cents) + int(cents - floor(cents) >= 0.5D)"
    revenue = aggregate_by(
        sales, ["product_id"], cents=f"sum({rounded_half_up})", products="1L"
    )
    sort_order = [desc("cents"), "product_id"]
    when_clauses = " ".join(
        f"WHEN (cents_so_far - cents) * 100BD < cents_total * {percentage}BD THEN '{name}'"
        for name, percentage in ABC_PERCENTAGES.items()
    )
    return with_running_totals(
        revenue, [], sort_order, ["cents", "products"]
    ).selectExpr(
        "product_id",
        "cents AS revenue_cents",
        "products_so_far AS revenue_rank",
        "try_divide(cents_so_far, cents_total) AS cumulative_share",
        f"CASE {when_clauses} ELSE 'C' END AS abc_class",
    )


def build_assortment_sketches(inventory: DataFrame) -> DataFrame:
    """Build monthly HLL sketches of products and store-product pairs, mergeable across months."""
    sketches = {
        name: f"hll_sketch_agg({hash_expr}, {SKETCH_BITS})"
        for name, hash_expr in _ASSORTMENT_EXPRS.items()
    }
    monthly = aggregate_by(
        _with_month_start(inventory), ["month_start"], row_count="count(*)", **sketches
    )
    period = date_format("month_start", "yyyy-MM")
    return monthly.withColumn("period", period).select(*SKETCH_COLUMNS)


def assortment(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products and store-product pairs per month and overall (period `all`)."""
    periods = sketches.withColumn("period", expr("explode(array(period, 'all'))"))
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in _ASSORTMENT_EXPRS
    }
    return aggregate_by(periods, ["period"], row_count="sum(row_count)", **estimates)


def compute_forecast_accuracy(inventory: DataFrame) -> DataFrame:
    """Compare store forecasts with actual sales. Stockout days censor demand and are excluded."""
    errors = inventory.selectExpr("*", "abs(demand_forecast - units_sold) AS error")
    return aggregate_by(
        _with_month_start(errors.filter("NOT stockout_flag AND error IS NOT NULL")),
        ["category", "month_start", "promotion_flag"],
        row_count="count(*)",
        mean_absolute_error="avg(error)",
        weighted_error="try_divide(sum(error), sum(units_sold))",
        forecast_ratio="try_divide(sum(demand_forecast), sum(units_sold))",
    )


def discount_response(inventory: DataFrame) -> DataFrame:
    """Estimate the regression slope of log sales on discount for each category.

    Store-product fixed effects control for differences between stores and products.
    """
    observations = (
        inventory.filter("NOT stockout_flag")
        .selectExpr(
            "category",
            *STORE_PRODUCT_KEY,
            "discount / 100 AS x",
            "log1p(units_sold) AS y",
        )
        .dropna(subset=["x", "y"])
    )
    pair_stats = aggregate_by(
        observations,
        ["category", *STORE_PRODUCT_KEY],
        reports="count(*)",
        xy="if(min(x) < max(x), regr_sxy(y, x), NULL)",
        xx="if(min(x) < max(x), regr_sxx(y, x), NULL)",
    )
    return aggregate_by(
        pair_stats,
        ["category"],
        row_count="sum(reports)",
        pair_count="count(*)",
        slope="round(try_divide(sum(xy), sum(xx)), 6)",
    )
