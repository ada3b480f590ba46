"""Regression tests for the physical plans of performance-critical queries."""

import re

import pytest

from stockwarden.named_queries import get_named_queries
from stockwarden.operators.duplicates import profile_key_skew
from stockwarden.plans import load
from stockwarden.preparation import exports
from stockwarden.run import FIRST_RUN
from stockwarden.sources.feeds import read_export_files
from stockwarden.sources.schemas import INVENTORY
from tests.feeds import HEADER, report

JVM_HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def _count(plan: str, operator: str) -> int:
    tree = plan.split("\n\n")[0].split("== Initial Plan ==")[0]
    return len(re.findall(rf"\b{operator}\b", tree))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("inventory_health", 1),
        ("inventory_coverage_days", 1),
        ("revenue_at_risk", 1),
        ("rolling_sales_velocity", 1),
        ("stockout_episodes", 1),
        ("fill_missing_stock_days", 1),
        ("smoothed_demand", 1),
        ("idle_stock", 1),
        ("stockout_rate_by_store", 2),
        ("sales_velocity", 2),
        ("discount_response", 2),
    ],
)
def test_store_product_queries_reuse_validation_shuffle(
    spark, small_feeds, explain, name, shuffles
):
    plan = explain(get_named_queries()[name](spark, small_feeds))
    assert _count(plan, "Exchange") == shuffles
    assert _count(plan, "Sort") == 1


@pytest.mark.parametrize("name", ["normalize_inventory", "duplicate_inventory_keys"])
def test_row_parsing_codegen_stays_under_huge_method_limit(
    spark, small_feeds, explain, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    code = explain(get_named_queries()[name](session, small_feeds), "codegen")
    method_sizes = map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))
    assert max(method_sizes) < JVM_HUGE_METHOD_LIMIT


def test_scan_prunes_columns_unused_by_report_or_rules(spark, small_feeds, explain):
    plan = explain(get_named_queries()["stockout_rate_by_store"](spark, small_feeds))
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert "units_sold" in read_schemas
    assert not re.search(
        "category|region|demand_forecast|landed_at|product_name", read_schemas
    )


@pytest.mark.parametrize(
    "name",
    [
        "row_count_anomaly",
        "reference_integrity",
        "stock_transfer_plan",
        "stock_at_order_time",
        "stockouts_from_late_deliveries",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(
    large_scale_spark, small_feeds, explain, name
):
    plan = explain(get_named_queries()[name](large_scale_spark, small_feeds))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_review_sample_applies_partial_limit_before_shuffle(
    spark, small_feeds, explain
):
    plan = explain(get_named_queries()["quarantine_review_sample"](spark, small_feeds))
    assert "row_number(), 20, Partial" in plan


def test_profiles_hot_keys_and_month_sizes_from_one_sample(large_scale_spark, explain):
    key_exprs = ("date_from_unix_date(int(id % 2)) AS day", "id % 3 AS store")
    df = large_scale_spark.range(900_000).selectExpr(*key_exprs)
    profile_df = profile_key_skew(df, ["day", "store"])
    assert sorted(row.salts is None for row in profile_df.collect()) == [False] * 6 + [
        True
    ]
    assert _count(explain(profile_df), "Sample") == 1


def test_export_lines_are_split_once_and_never_shuffled(spark, tmp_path, explain):
    (tmp_path / "till.csv").write_text(f"{HEADER}\n2023-07-01,S1,P1")
    lines_df = read_export_files(spark, str(tmp_path))
    plan = explain(exports.parse_lines(lines_df, exports.read_layouts(lines_df)))
    assert (_count(plan, "Exchange"), plan.count("split(")) == (0, 1)


def test_read_partitions_prunes_other_months(deliver, lake, explain):
    reports = [report("2024-02-01"), report("2024-03-01")]
    load.load_curated(deliver(inventory_daily=reports), INVENTORY, lake, FIRST_RUN)
    march_df = lake.curated(INVENTORY).read_partitions({"year=2024/month=3"})
    assert re.search(r"PartitionFilters: \[.*year=2024/month=3", explain(march_df))
    assert march_df.count() == 1
