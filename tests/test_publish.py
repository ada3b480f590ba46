"""Tests that a lake's catalog views, dashboards and analyses match SQL run on its raw feeds."""

from datetime import UTC, datetime

import pytest

from stockwarden.crosscheck import build_crosscheck_sql
from stockwarden.named_queries import get_named_queries
from stockwarden.plans import load, publish
from stockwarden.quality.delivery import Delivery
from stockwarden.reports.views import view
from stockwarden.run import AS_OF, FIRST_RUN, SECOND_RUN
from stockwarden.sources.catalog import Catalog
from stockwarden.sources.lake import Lake
from stockwarden.sources.schemas import INVENTORY
from tests.feeds import report
from tests.helpers import assert_matches_sql, data_files, values

HISTORY_VIEWS = ("latest_dq_status", "quality_score_trend")
DATASETS = {
    "inventory/headline": "inventory_dashboard_refresh",
    "inventory/stockout_rate_by_store": "stockout_rate_by_store",
    "inventory/stockout_rate_by_category": "stockout_rate_by_category",
    "inventory/supplier_delay_rate": "supplier_delay_rate",
    "inventory/replenishment_priority": "replenishment_priority",
    "quality/headline": "quality_dashboard_refresh",
    "quality/failed_rules_by_severity": "failed_rules_by_severity",
    "quality/quarantine_summary": "quarantine_summary",
}


@pytest.fixture(scope="module")
def published(spark, awkward_feeds, tmp_path_factory) -> str:
    """Load the edge-case feeds into a lake, publish it twice as `awkward`, and return its root."""
    root = str(tmp_path_factory.mktemp("published"))
    lake = Lake.under(spark, root)
    load.run_load(Delivery.from_parquet(spark, awkward_feeds), lake, FIRST_RUN)
    files_before = data_files(root)
    for _attempt in range(2):
        publish.publish_views(Catalog(lake, "awkward"), AS_OF)
    assert data_files(root) == files_before
    return root


@pytest.mark.parametrize("name", HISTORY_VIEWS)
def test_published_scores_match_stored_scores(spark, published, name):
    cols = ("table_name", "total_rules", "failed_rules", "quality_score")
    stored_df = spark.table("awkward_quality.dq_table_scores")
    assert values(spark.table(f"awkward_quality.vw_{name}"), *cols) == values(
        stored_df, *cols
    )


@pytest.mark.parametrize(
    "name",
    [
        *("stockout_episodes", "order_fulfilment", "stock_at_order_time"),
        *(
            "failed_rules_by_severity",
            "quarantine_summary",
            "row_level_quality_summary",
        ),
    ],
)
def test_lake_query_matches_sql_on_raw_feeds(spark, published, awkward_feeds, name):
    result_df = get_named_queries()[name](spark, published)
    assert_matches_sql(result_df, awkward_feeds, build_crosscheck_sql(name))


def test_monitoring_includes_load_not_yet_in_history(spark, published, awkward_feeds):
    expected_counts = {
        "latest_dq_status": 3,
        "quality_score_trend": 3,
        "rule_status_latest": 24,
    }
    for name, count in (expected_counts | {"quality_alerts": 0}).items():
        assert get_named_queries()[name](spark, published).count() == count
    sample = get_named_queries()["quarantine_review_sample"]
    assert set(sample(spark, published).collect()) == set(
        sample(spark, awkward_feeds).collect()
    )


def test_catalog_restored_in_new_session_includes_new_partitions(spark, raw_zone):
    raw_dir = raw_zone(
        inventory_daily=[
            report("2024-02-01"),
            report("2024-03-01"),
            report("2024-03-02", sold=-1),
        ],
        inventory_resend=[
            report("2024-03-05", stock=4),
            report("2024-07-01"),
            report(None),
        ],
    )
    objects_df = get_named_queries()["restore_lake_catalog"](spark, raw_dir)
    counts = dict(values(objects_df, "object_name", "row_count"))
    assert len(counts) == 26
    assert counts.items() >= {
        *(("inventory_daily", 3), ("shipments", 0), ("quarantine_inventory_daily", 1)),
        *(("dq_rule_results", 24), ("vw_products_below_reorder_threshold", 1)),
        *(("vw_row_count_anomaly", 3), ("vw_quality_score_trend", 3)),
    }


def test_restore_catalog_is_idempotent(spark, published):
    files_before = data_files(published)
    publish.restore_catalog(spark.newSession(), f"{published}/quality/catalog.sql")
    assert data_files(published) == files_before


def test_views_include_newly_registered_partitions(spark, deliver, lake):
    catalog = Catalog(lake, "growing")
    publish.publish_views(catalog)
    assert spark.table("growing_curated.vw_inventory_health").isEmpty()
    for num_months, day in enumerate(("2024-02-01", "2024-03-01"), start=1):
        load.load_curated(
            deliver(inventory_daily=[report(day)]), INVENTORY, lake, SECOND_RUN
        )
        catalog.register()
        assert spark.table("growing_curated.vw_inventory_health").count() == num_months

    # At any time of day, the date in at least one of these time zones differs from the UTC date.
    for time_zone in ("+14:00", "-12:00"):
        session = spark.newSession()
        start_date = datetime.now(UTC).date()
        session.conf.set("spark.sql.session.timeZone", time_zone)
        (freshness,) = session.table(
            "growing_quality.vw_dataset_freshness_status"
        ).collect()
        assert start_date <= freshness.as_of_date <= datetime.now(UTC).date()
        assert freshness.freshness_status == "Stale"
        inventory_df = session.table("growing_curated.inventory_daily")
        (today,) = values(
            view("dataset_freshness_status", inventory=inventory_df), "as_of_date"
        )
        assert start_date <= today <= datetime.now(UTC).date()


def test_rejects_prefix_registered_to_another_lake(published, lake):
    with pytest.raises(ValueError, match="belongs to the lake at"):
        Catalog(lake, "awkward").register()


def test_prefix_must_be_valid_identifier(lake):
    with pytest.raises(ValueError, match="plain name"):
        Catalog(lake, "two words")
