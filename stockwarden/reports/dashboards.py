"""Datasets for the inventory and quality dashboards.

A refresh overwrites one Parquet folder per chart, then writes and returns the `headline` row.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc, expr, row_number

from stockwarden.actions import run_concurrently
from stockwarden.functions.parsing import as_number
from stockwarden.operators.rows import combine_single_rows, aggregate_by
from stockwarden.quality.results import rule_results
from stockwarden.reports.views import view
from stockwarden.run import Run
from stockwarden.sources.files import child


def _low_stock_reports(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Return inventory rows at or below their product's maximum reorder level, without fan-out."""
    max_levels = aggregate_by(
        products, ["product_id"], top_level=f"max({as_number('reorder_level')})"
    )
    return inventory.join(max_levels, "product_id").filter(
        "inventory_on_hand <= top_level"
    )


def replenishment_priority(
    inventory: DataFrame, products: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the `top_n` inventory rows furthest below a reorder level, ranked from 1."""
    tiebreakers = ["store_id", "product_id", "event_date"]
    # A row can only reach the top N if it does so against its product's maximum reorder level.
    # Limit first so that duplicate product rows are joined to at most `top_n` inventory rows.
    shortfall = expr("top_level - inventory_on_hand")
    candidates = (
        _low_stock_reports(inventory, products)
        .orderBy(shortfall.desc(), *tiebreakers)
        .limit(top_n)
    )
    below_threshold = view(
        "products_below_reorder_threshold", inventory=candidates, products=products
    )
    sort_order = [
        desc("units_below_threshold"),
        *tiebreakers,
        asc_nulls_last("reorder_quantity"),
    ]
    priority = row_number().over(Window.orderBy(*sort_order)).alias("priority")
    return below_threshold.orderBy(*sort_order).limit(top_n).select(priority, "*")


def _overwrite_dataset(rows: DataFrame, folder: str, name: str) -> DataFrame:
    path = child(folder, name)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_datasets(folder: str, **datasets: DataFrame) -> dict[str, DataFrame]:
    """Overwrite `<folder>/<name>` with each dataset and read it back."""
    spark = next(iter(datasets.values())).sparkSession
    write_tasks = [
        partial(_overwrite_dataset, df, folder, name) for name, df in datasets.items()
    ]
    return dict(zip(datasets, run_concurrently(spark, write_tasks), strict=True))


def refresh_inventory_dashboard(
    inventory: DataFrame,
    shipments: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    folder: str,
) -> DataFrame:
    """Write the stockout, supplier delay and replenishment datasets and the headline metrics."""
    chart_datasets = overwrite_datasets(
        folder,
        stockout_rate_by_store=view("stockout_rate_by_store", inventory=inventory),
        stockout_rate_by_category=view(
            "stockout_rate_by_category", inventory=inventory
        ),
        supplier_delay_rate=view(
            "supplier_delay_rate", shipments=shipments, suppliers=suppliers
        ),
        replenishment_priority=replenishment_priority(inventory, products),
    )
    min_stock = aggregate_by(
        inventory, ["product_id"], inventory_on_hand="min(inventory_on_hand)"
    )
    headline = combine_single_rows(
        chart_datasets["stockout_rate_by_store"].selectExpr(
            "coalesce(sum(stockout_records), 0) AS total_stockout_records",
            "sum(stockout_records) / sum(total_records) AS avg_stockout_rate",
        ),
        _low_stock_reports(min_stock, products).selectExpr(
            "count(*) AS products_requiring_replenishment"
        ),
        shipments.selectExpr(
            "avg(delay_days) AS avg_supplier_delay_days",
            "try_divide(count_if(delay_days > 0), count(*)) AS supplier_delay_rate",
        ),
    )
    return _overwrite_dataset(headline, folder, "headline")


def refresh_quality_dashboard(
    reason_counts: DataFrame, run: Run, folder: str
) -> DataFrame:
    """Write rule status, failures by severity, quarantine reasons and the headline metrics.

    `reason_counts` holds row counts per table and failure reason, including valid inventory rows.
    """
    counts = _overwrite_dataset(reason_counts, folder, "reason_counts")
    results = _overwrite_dataset(rule_results(counts, run), folder, "rule_status")
    overwrite_datasets(
        folder,
        failed_rules_by_severity=view("failed_rules_by_severity", rule_results=results),
        quarantine_summary=view("quarantine_summary", reason_counts=counts),
    )
    inventory_metrics = counts.filter("table_name = 'inventory_daily'").selectExpr(
        "coalesce(sum(row_count) FILTER (WHERE failure_reason = ''), 0) AS curated_rows",
        "coalesce(sum(row_count) FILTER (WHERE failure_reason <> ''), 0) AS quarantined_rows",
        "coalesce(sum(row_count), 0) AS total_input_rows",
        "try_divide(curated_rows, total_input_rows) AS row_pass_rate",
    )
    rule_metrics = results.selectExpr(
        "count(*) AS rules_checked", "count_if(status = 'FAIL') AS rules_failed"
    )
    return _overwrite_dataset(
        combine_single_rows(inventory_metrics, rule_metrics), folder, "headline"
    )
