"""Test that sketches and samples stay within their error bounds of the exact results."""

from collections import Counter, defaultdict

import pytest

from stockwarden.analytics import queries as analytics
from stockwarden.analytics import sales
from stockwarden.crosscheck import has_crosscheck
from stockwarden.named_queries import get_named_queries
from stockwarden.quality import diagnostics
from stockwarden.quality import queries as quality
from stockwarden.quality.profiles import QUANTILE_MEASURES, QUANTILES
from tests.helpers import crosscheck_rows, values


@pytest.fixture(params=["awkward_feeds", "sample_feeds"])
def folder(request):
    return request.getfixturevalue(request.param)


def _get_quarantined_rows(folder):
    return [
        row
        for row in crosscheck_rows(folder, "judged_inventory")
        if row["failure_reason"]
    ]


@pytest.mark.parametrize(
    "name", [name for name in get_named_queries() if not has_crosscheck(name)]
)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_feeds, name):
    assert get_named_queries()[name](spark, empty_feeds).collect() == []


def test_assortment_is_within_five_percent(spark, folder):
    reports_by_period = defaultdict(list)
    for row in crosscheck_rows(folder, "passed_inventory"):
        for period in ("all", row["event_date"].isoformat()[:7]):
            reports_by_period[period].append(
                (row["store_id"], row["product_id"], row["stockout_flag"])
            )

    estimates = analytics.approx_monthly_assortment(spark, folder).collect()
    assert sorted(row.period for row in estimates) == sorted(reports_by_period)
    for period, row_count, *approx_counts in estimates:
        reports = reports_by_period[period]
        exact_counts = [
            len({product for _store, product, _stockout in reports}),
            len({(store, product) for store, product, _stockout in reports}),
            len({(store, product) for store, product, stockout in reports if stockout}),
        ]
        assert row_count == len(reports)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_merged_monthly_sketches_count_overlapping_pairs_once(spark):
    reports_df = spark.range(300_000).selectExpr(
        "add_months(DATE'2024-01-01', int(id / 150000)) AS event_date",
        "string(id % 200000 % 7) AS store_id",
        "string(id % 200000) AS product_id",
        "false AS stockout_flag",
    )
    total_row = (
        sales.assortment(sales.build_assortment_sketches(reports_df))
        .filter("period = 'all'")
        .first()
    )
    assert list(total_row[1:]) == pytest.approx(
        [300_000, 200_000, 200_000, 0], rel=0.05
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    for row in crosscheck_rows(folder, "passed_inventory"):
        for measure in QUANTILE_MEASURES:
            if row[measure] is not None:
                groups[row["category"], measure].append(row[measure])

    estimates = quality.approx_inventory_quantiles(spark, folder).collect()
    assert Counter(row[:2] for row in estimates) == Counter(list(groups))
    for row in estimates:
        group = groups[row.category, row.measure]
        assert row[2:5] == (len(group), min(group), max(group))
        for name, quantile in QUANTILES.items():
            estimate = row[name]
            assert estimate in group
            assert (
                sum(value < estimate for value in group) / len(group)
                <= quantile + 0.005
            )
            assert (
                sum(value <= estimate for value in group) / len(group)
                >= quantile - 0.005
            )


def test_frequent_keys_include_all_heavy_hitters_and_exclude_rare_keys(spark, folder):
    rows = _get_quarantined_rows(folder)
    exact_counts = Counter(
        (column, row[column]) for row in rows for column in ("store_id", "product_id")
    )
    frequent_keys = quality.approx_frequent_failure_keys(spark, folder).collect()
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    }
    assert heavy_hitters <= {row[:2] for row in frequent_keys}
    for column, value, estimate, total in frequent_keys:
        assert total == len(rows)
        assert exact_counts[column, value] >= 0.005 * total
        assert abs(estimate - exact_counts[column, value]) <= 0.005 * total


def test_frequent_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000, numPartitions=5).selectExpr(
        "if(id % 100 = 0, NULL, string(id)) AS store_id",
        "CASE WHEN id < 2000 THEN 'often' WHEN id % 250 = 0 THEN 'seldom' ELSE string(id) END"
        " AS product_id",
    )
    frequent_keys_df = diagnostics.frequent_failure_keys(df)
    assert values(frequent_keys_df, "key_column", "key_value") == [
        ("product_id", "often"),
        ("store_id", None),
    ]


def test_review_sample_contains_failed_rows_for_each_rule(spark, folder):
    sample_columns = ("event_date", "store_id", "product_id", "failure_reason")
    failures_by_rule = defaultdict(Counter)
    for row in _get_quarantined_rows(folder):
        for rule in row["failure_reason"].split("; "):
            failures_by_rule[rule][tuple(row[name] for name in sample_columns)] += 1

    sample = quality.quarantine_review_sample(spark, folder).collect()
    assert {row.rule_name for row in sample} == set(failures_by_rule)
    for rule, candidates in failures_by_rule.items():
        rule_sample = [row for row in sample if row.rule_name == rule]
        expected_size = min(20, candidates.total())
        assert sorted(row.sample_no for row in rule_sample) == list(
            range(1, expected_size + 1)
        )
        assert {row.failed_row_count for row in rule_sample} == {candidates.total()}
        assert Counter(row[3:] for row in rule_sample) <= candidates


def test_review_sample_weights_duplicates_equally_and_is_deterministic_per_seed(spark):
    df = spark.range(30_000).selectExpr(
        "DATE'2024-03-01' AS event_date",
        "if(id < 10000, 'copied', string(id)) AS store_id",
        "string(NULL) AS product_id",
        "'rule_' || id % 100 AS failure_reason",
    )

    def draw_sample(candidates_df, seed):
        sample_df = diagnostics.sample_for_review(candidates_df, seed=seed)
        return values(sample_df, "rule_name", "sample_no", "store_id")

    sample = draw_sample(df, seed=1)
    duplicate_fraction = sum(store == "copied" for *_, store in sample) / len(sample)
    assert duplicate_fraction == pytest.approx(1 / 3, abs=0.04)
    assert draw_sample(df.repartition(3), seed=1) == sample
    assert draw_sample(df, seed=2) != sample
