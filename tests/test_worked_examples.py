"""Test the less obvious queries on small datasets with hand-calculated expected results."""

import math

import pytest

from stockwarden.analytics import queries as analytics
from stockwarden.models import queries as models
from stockwarden.quality import queries as quality
from stockwarden.sources.schemas import STORE_PRODUCT_KEY
from tests.feeds import landing_timestamp, order, product, report, shipment
from tests.helpers import assert_same_rows, values


def _make_march_report(day, **changes):
    return report(f"2024-03-{day:02}", **changes)


def test_stockout_episode_ends_at_missing_day_and_recovers_only_when_in_stock(
    spark, raw_zone
):
    reports = [
        *(_make_march_report(day, sold=10) for day in (1, 2, 3, 5, 7)),
        _make_march_report(6),
    ]
    episodes_df = analytics.stockout_episodes(spark, raw_zone(inventory_daily=reports))
    actual = values(episodes_df, "day(start_date)", "stockout_days", "recovered")
    assert actual == [(1, 3, False), (5, 1, True), (7, 1, False)]


def test_idle_stock_requires_seven_in_stock_days_without_sales(spark, raw_zone):
    reports = [
        _make_march_report(day, store="S1", sold=int(day == 2), price="3")
        for day in range(1, 10)
    ]
    reports += [
        _make_march_report(day, store="S2", sold=int(day == 3)) for day in range(1, 10)
    ]
    reports += [
        _make_march_report(day, product="P2", stock=0, sold=0) for day in range(1, 10)
    ]
    reports += [
        _make_march_report(day, store="S2", product="P2", sold=0, price=None)
        for day in range(1, 10)
    ]
    idle_df = analytics.idle_stock(spark, raw_zone(inventory_daily=reports))
    actual = values(
        idle_df, *STORE_PRODUCT_KEY, "day(last_sale_date)", "idle_days", "stock_value"
    )
    assert actual == [("S1", "P1", 2, 7, 30), ("S2", "P2", None, 9, None)]


def test_transfer_plan_allocates_largest_surplus_to_largest_deficit_first(
    spark, raw_zone
):
    stock_by_store = {"A": 17.9, "B": 14, "C": 10, "D": 5, "E": 7, "F": 7}
    raw_dir = raw_zone(
        inventory_daily=[
            report(store=store_id, stock=units, sold=0)
            for store_id, units in stock_by_store.items()
        ],
        stores=[{"store_id": store_id} for store_id in stock_by_store],
        products=[product("P1", reorder_level="10")],
    )
    plan_df = analytics.stock_transfer_plan(spark, raw_dir)
    actual = values(plan_df, "from_store_id", "to_store_id", "units")
    assert actual == [("A", "D", 5), ("A", "E", 2), ("B", "E", 1), ("B", "F", 3)]


def test_stockouts_are_attributed_to_longest_overdue_open_order(spark, raw_zone):
    overdue_periods = {"V1": (2, 6), "V2": (3, 5), "V3": (4, 8)}
    raw_dir = raw_zone(
        inventory_daily=[_make_march_report(day, sold=10) for day in range(1, 10)],
        suppliers=[{"supplier_id": supplier_id} for supplier_id in overdue_periods],
        purchase_orders=[
            order(
                supplier_id,
                supplier_id=supplier_id,
                expected_delivery_date=f"2024-03-0{due_day}",
            )
            for supplier_id, (due_day, _received_day) in overdue_periods.items()
        ],
        shipments=[
            shipment(supplier_id, supplier_id, received_date=f"2024-03-0{received_day}")
            for supplier_id, (_due_day, received_day) in overdue_periods.items()
        ],
    )
    attribution_df = analytics.stockouts_from_late_deliveries(spark, raw_dir)
    assert values(attribution_df, "supplier_id", "stockout_days") == [
        (None, 3),
        ("V1", 4),
        ("V3", 2),
    ]


def test_smoothing_selects_high_alpha_for_step_change_and_low_for_single_value(
    spark, raw_zone
):
    reports = [
        _make_march_report(1, sold=0),
        _make_march_report(5, sold=8),
        _make_march_report(6, sold=8),
        _make_march_report(1, store="S2"),
    ]
    fits = models.smoothed_demand(spark, raw_zone(inventory_daily=reports)).collect()
    assert_same_rows(
        fits, [("S1", "P1", 3, 0.9, 7.92, 64.64), ("S2", "P1", 1, 0.1, 2.0, 0.0)]
    )


def test_id_correction_requires_unique_master_id_match(spark, raw_zone):
    reports = [
        report(store=" s1"),
        report(product="p1"),
        _make_march_report(2, store=" s1", sold=-1),
    ]
    raw_dir = raw_zone(
        inventory_daily=reports, products=[product("P1"), product("P1 ")]
    )
    corrections_df = quality.misspelt_inventory_ids(spark, raw_dir)
    assert corrections_df.collect() == [("store_id", " s1", "S1", 2, 1)]


def test_change_log_compares_consecutive_updates(spark, raw_zone):
    price_by_day = {1: "4.99", 2: "6", 3: "6", 4: None}
    updates = [
        product(unit_price=price, landed_at=landing_timestamp(f"2024-07-0{day}", 12))
        for day, price in price_by_day.items()
    ]
    changes_df = quality.product_change_log(spark, raw_zone(product_updates=updates))
    actual = values(
        changes_df, "day(changed_at)", "column_name", "old_value", "new_value"
    )
    assert actual == [(2, "unit_price", "4.99", "6"), (4, "unit_price", "6", None)]


def test_idle_stock_excludes_write_offs_and_flags_stale_reports(spark, raw_zone):
    reports = [
        _make_march_report(day, stock=10 * (day <= 8), sold=0) for day in range(1, 20)
    ]
    for product_id, last_report_date in (("P1", "2024-06-15"), ("P2", "2024-06-16")):
        reports += [
            _make_march_report(day, store="S2", product=product_id, sold=0)
            for day in range(1, 8)
        ]
        reports += [
            report(
                last_report_date,
                "S2",
                product_id,
                stock=4,
                sold=0,
                units_sold=None,
                price="2",
            )
        ]
    idle_df = analytics.idle_stock(spark, raw_zone(inventory_daily=reports))
    actual = values(
        idle_df,
        *STORE_PRODUCT_KEY,
        "day(last_report_date)",
        "idle_days",
        "stock_value",
        "is_stale",
    )
    assert actual == [("S2", "P1", 15, 7, 8, True), ("S2", "P2", 16, 7, 8, False)]


def test_pass_fail_counts_are_zero_for_empty_feeds(spark, raw_zone):
    counts_df = quality.pass_fail_counts(
        spark, raw_zone(purchase_orders=[order(), order(None)])
    )
    expected = [
        ("inventory_daily", 0, 0),
        ("purchase_orders", 1, 1),
        ("shipments", 0, 0),
    ]
    assert sorted(counts_df.collect()) == expected


def test_spike_alert_requires_failures_above_three_times_seven_run_average(
    spark, raw_zone
):
    failed_counts = [900, 2, 2, 2, 2, 2, 2, 2, 6, 8, 0, 1]
    rule_history = [
        {
            "ingest_run_id": f"r{index:02}",
            "checked_at": f"2024-03-{index + 1:02}",
            "rule_name": "rule",
        }
        | {
            "table_name": "t",
            "status": "FAIL" if count else "PASS",
            "failed_row_count": count,
        }
        for index, count in enumerate(failed_counts)
    ]
    alerts_df = quality.quality_alerts(
        spark, raw_zone(dq_rule_history=rule_history + rule_history[8:9])
    )
    actual = values(
        alerts_df, "ingest_run_id", "alert_type", "round(7 * baseline_failed_rows)"
    )
    assert actual == [("r09", "spike", 18), ("r11", "new_failure", 22)]


@pytest.fixture
def four_orders(raw_zone):
    """Create a raw zone with four orders of ten units due on 5 March, plus a cancelled order.

    O1 is completed on its due date, O2 is late and over-delivered, O3 is under-delivered,
    and O4 has no units received.
    """
    receipts = [("O1", 3, 4), ("O1", 5, 6), ("O2", 6, 12), ("O3", 9, 3), ("O4", 4, 0)]
    shipments = [
        shipment(
            f"H{day}",
            po_id,
            received_date=f"2024-03-0{day}",
            quantity_received=str(units),
        )
        for po_id, day, units in receipts
    ]
    orders = [
        *(order(f"O{number}") for number in range(1, 5)),
        order("O5", status=" CANCELLED"),
    ]
    return raw_zone(purchase_orders=orders, shipments=shipments + shipments[:1])


def test_order_completes_when_cumulative_receipts_reach_order_quantity(
    spark, four_orders
):
    fulfilment_df = analytics.order_fulfilment(spark, four_orders)
    assert values(
        fulfilment_df, "po_id", "receipt_count", "day(completed_date)", "fulfilment"
    ) == [
        ("O1", 2, 5, "complete"),
        ("O2", 1, 6, "over"),
        ("O3", 1, None, "short"),
        ("O4", 0, None, "none"),
        ("O5", 0, None, "none"),
    ]


def test_scorecard_caps_over_deliveries_and_excludes_cancelled_orders(
    spark, four_orders
):
    (scorecard_row,) = analytics.supplier_scorecard(spark, four_orders).collect()
    assert scorecard_row[2:] == (4, 1 / 4, 23 / 40, 5)


def test_overdue_orders_change_aging_bucket_on_day_eight(spark, raw_zone):
    due_days = {"O1": 30, "O2": 29, "O3": 23, "O4": 22}
    raw_dir = raw_zone(
        purchase_orders=[
            order(po_id, expected_delivery_date=f"2024-06-{due_days[po_id]}")
            for po_id in due_days
        ],
        shipments=[
            shipment("H1", "O3", quantity_received="4"),
            shipment("H2", "O4", received_date="2024-07-01"),
        ],
    )
    aging_df = analytics.overdue_order_aging(spark, raw_dir)
    assert sorted(aging_df.collect()) == [("V1", 1, 2, 16, 7), ("V1", 8, 1, 10, 8)]


def test_reporting_gap_counts_distinct_quarantined_days(spark, raw_zone):
    reports = [
        *map(_make_march_report, (2, 3, 5, 5, 8)),
        _make_march_report(1, price="0"),
        _make_march_report(7, price="0"),
    ]
    gaps_df = analytics.reporting_gaps(spark, raw_zone(inventory_daily=reports))
    actual = values(
        gaps_df, "day(gap_start)", "day(gap_end)", "missing_days", "quarantined_days"
    )
    assert actual == [(4, 7, 4, 2)]


def test_stock_forward_fill_stops_after_seven_days_or_at_end_date(spark, raw_zone):
    reports = [report("2024-06-19"), report("2024-06-21", available_stock=None)]
    raw_dir = raw_zone(inventory_daily=[*reports, report("2024-06-29", stock=5)])
    filled_df = analytics.fill_missing_stock_days(spark, raw_dir)
    actual = values(filled_df, "day(stock_date)", "days_carried", "available_stock")
    assert actual == [
        *((19 + days, days, 8) for days in range(8)),
        (29, 0, 3),
        (30, 1, 3),
    ]


def test_abc_class_changes_when_preceding_cumulative_share_reaches_threshold(
    spark, raw_zone
):
    units_sold = {"P1": 50, "P2": 30, "P3": 15, "P4": 5}
    raw_dir = raw_zone(
        inventory_daily=[
            report(product=product_id, stock=99, sold=units_sold[product_id])
            for product_id in units_sold
        ],
        products=list(map(product, units_sold)),
    )
    classes_df = analytics.product_abc_classes(spark, raw_dir)
    actual = values(classes_df, "revenue_rank", "abc_class", "cumulative_share")
    assert actual == [(1, "A", 0.5), (2, "A", 0.8), (3, "B", 0.95), (4, "C", 1)]


def test_drift_uses_right_inclusive_bins_and_requires_previous_month(spark, raw_zone):
    sales_by_month = {1: 1, 2: 5, 3: 5.5, 5: 9}
    reports = [
        report(f"2024-0{month}-01", sold=units)
        for month, units in sales_by_month.items()
    ]
    drift_df = quality.sales_distribution_drift(
        spark, raw_zone(inventory_daily=reports)
    )
    actual = values(drift_df, "month(month_start)", "drift_index")
    assert_same_rows(actual, [(2, 0.0), (3, 2 / 4.5 * math.log(3))])


def test_discount_slope_ignores_store_products_with_constant_discount(spark, raw_zone):
    reports = [
        _make_march_report(1, sold=1),
        _make_march_report(2, sold=3, discount="50"),
        _make_march_report(3, sold=10),
    ]
    reports += [
        _make_march_report(day, store="S2", sold=day, discount="90") for day in (1, 9)
    ]
    response_df = analytics.discount_response(spark, raw_zone(inventory_daily=reports))
    assert response_df.collect() == [("Toys", 4, 2, round(2 * math.log(2), 6))]


def test_reorder_review_returns_suggestion_or_reason_per_active_store_product(
    spark, raw_zone
):
    day_counts = {("S1", "P1"): 14, ("S2", "P1"): 13, ("S1", "P2"): 14}
    reports = [
        report(f"2024-04-{day + 1}", *key)
        for key in day_counts
        for day in range(day_counts[key])
    ]
    raw_dir = raw_zone(
        inventory_daily=[*reports, report("2024-03-31", "S2", "P2")],
        products=[product("P1"), product("P2", supplier_id=None)],
        purchase_orders=[order()],
        shipments=[shipment()],
    )
    review_df = analytics.reorder_level_review(spark, raw_dir)
    assert values(
        review_df, *STORE_PRODUCT_KEY, "suggested_level", "no_suggestion_reason"
    ) == [
        ("S1", "P1", 10, None),
        ("S1", "P2", None, "no_known_lead_time"),
        ("S2", "P1", None, "too_few_days_in_stock"),
    ]
