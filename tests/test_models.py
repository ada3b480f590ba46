"""Test that models beat their baselines on holdout data without target leakage."""

import logging
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwarden.models import (
    anomalies,
    demand,
    lost_sales,
    queries,
    regression,
    risk,
    suggestions,
)
from stockwarden.models.segments import segment_products_by_demand
from stockwarden.quality.curated import CuratedTables
from stockwarden.sources.schemas import INVENTORY, ORDERS, SHIPMENTS, SUPPLIERS
from tests.feeds import order, report, shipment
from tests.helpers import assert_same_rows, crosscheck_rows, values

LAST_DAY = date(2024, 6, 30)


@pytest.fixture(params=["simulated_feeds", "sample_feeds"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def chain(spark, simulated_feeds):
    return CuratedTables.open(spark, simulated_feeds)


def _get_reports_by_key(folder):
    rows = crosscheck_rows(folder, "passed_inventory")
    return {
        (row["event_date"], row["store_id"], row["product_id"]): row for row in rows
    }


def _compute_roc_auc(labels_and_scores):
    """Return the fraction of positive/negative pairs ranked correctly, counting ties as half."""
    positive_scores = np.array([score for label, score in labels_and_scores if label])[
        :, None
    ]
    negative_scores = np.array(
        [score for label, score in labels_and_scores if not label]
    )
    return (
        np.mean(positive_scores > negative_scores)
        + np.mean(positive_scores == negative_scores) / 2
    )


def _update_where(df, condition, **expressions):
    updates = {
        name: F.expr(f"if({condition}, {expr}, {name})")
        for name, expr in expressions.items()
    }
    return df.withColumns(updates)


def test_demand_forecast_beats_store_forecast_baseline(spark, folder, caplog):
    with caplog.at_level(logging.INFO, "stockwarden"):
        forecast = queries.demand_forecast_model(spark, folder).collect()
    reports = _get_reports_by_key(folder)
    holdout_keys = [key for key in reports if date(2024, 6, 3) <= key[0] <= LAST_DAY]
    assert sorted(row[:3] for row in forecast) == sorted(holdout_keys)
    assert all(0 <= row.predicted_units < np.inf for row in forecast)

    in_stock = [
        row[3:] for row in forecast if reports[row[:3]]["stockout_flag"] is False
    ]
    actual, baseline, predicted = np.array(
        [units for units in in_stock if None not in units]
    ).T
    assert np.abs(predicted - actual).mean() <= 0.92 * np.abs(baseline - actual).mean()
    assert "stores_mean_absolute_error" in caplog.text


def test_demand_forecast_ignores_holdout_sales_and_stock(chain):
    modified_df = _update_where(
        chain.inventory,
        "event_date > '2024-06-02'",
        units_sold="999",
        inventory_on_hand="NULL",
        available_stock="-5",
        units_ordered="77",
        stockout_flag="NOT stockout_flag",
    )

    def predict_demand(df):
        predictions_df = demand.backtest_demand(df, LAST_DAY).predictions
        return values(predictions_df, *INVENTORY.key, "predicted_units")

    assert_same_rows(predict_demand(modified_df), predict_demand(chain.inventory))


# Synthetic outliers: a placeholder value and a barcode.
@pytest.mark.parametrize("absurd", [99_999, 4_123_456_789_012])
def test_demand_forecast_is_robust_to_outliers(chain, absurd):
    day_filter = "event_date = '{}' AND store_id = 'S1'".format
    corrupted_df = _update_where(
        chain.inventory, day_filter("2024-04-10"), units_sold=absurd
    )
    corrupted_df = _update_where(
        corrupted_df, day_filter("2024-04-20"), demand_forecast=absurd
    )
    clean_mae, corrupted_mae = (
        demand.backtest_demand(df, LAST_DAY).quality["mean_absolute_error"]
        for df in (chain.inventory, corrupted_df)
    )
    assert corrupted_mae <= 1.02 * clean_mae


def test_high_volume_pair_is_forecast_accurately_without_degrading_others(chain):
    pair_filter = "store_id = 'S1' AND product_id = 'P9'"
    updates = {name: f"{name} + 150000" for name in ("units_sold", "demand_forecast")}
    backtest = demand.backtest_demand(
        _update_where(chain.inventory, pair_filter, **updates), LAST_DAY
    )
    forecasts = values(backtest.predictions.filter(pair_filter), "predicted_units")
    assert (
        forecasts == pytest.approx([150_000] * len(forecasts), rel=0.001) and forecasts
    )
    metrics = backtest.quality
    assert (
        metrics["mean_absolute_error"] <= 0.92 * metrics["stores_mean_absolute_error"]
    )


def test_non_converging_fits_raise_convergence_error(chain, monkeypatch):
    monkeypatch.setattr(regression, "MAX_PASSES", 2)
    with pytest.raises(regression.ConvergenceError):
        risk.backtest_stockout_risk(chain.inventory, date(2024, 6, 1), LAST_DAY)
    with pytest.raises(regression.ConvergenceError):
        lost_sales.fit_day_factors(
            np.array([1.0, 2.0]), lambda _factors: np.array([1.1, 1.9])
        )
    with pytest.raises(regression.ConvergenceError):
        segment_products_by_demand(chain.inventory, max_passes=1)


def test_stockout_risk_meets_auc_threshold_and_beats_base_rate(spark, folder):
    reports = _get_reports_by_key(folder)
    stockouts = {key for key, row in reports.items() if row["stockout_flag"]}
    labels_by_key = {
        (day, *pair): any(
            (day + timedelta(offset), *pair) in stockouts for offset in range(1, 8)
        )
        for (day, *pair), row in reports.items()
        if row["stockout_flag"] is False
    }
    base_rate = np.mean(
        [label for key, label in labels_by_key.items() if key[0] <= date(2024, 5, 24)]
    )
    holdout_keys = [
        key for key in labels_by_key if date(2024, 6, 1) <= key[0] <= date(2024, 6, 23)
    ]

    predictions = queries.stockout_risk_model(spark, folder).collect()
    assert_same_rows(
        [row[:4] for row in predictions],
        [(*key, labels_by_key[key]) for key in holdout_keys],
    )
    labels, probabilities = np.array([row[3:] for row in predictions], dtype=float).T
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    assert _compute_roc_auc([row[3:] for row in predictions]) >= 0.78
    assert np.mean((probabilities - labels) ** 2) < np.mean((base_rate - labels) ** 2)


def test_stockout_risk_ignores_future_reports(chain):
    after_cutoff = "event_date > '2024-06-10'"
    modified_df = _update_where(
        chain.inventory, after_cutoff, units_sold="999", stockout_flag="true"
    )

    def predict_until_cutoff(df):
        predictions_df = risk.backtest_stockout_risk(
            df, date(2024, 6, 1), LAST_DAY
        ).predictions
        return values(
            predictions_df.filter(f"NOT {after_cutoff}"), *INVENTORY.key, "risk"
        )

    assert_same_rows(
        predict_until_cutoff(modified_df), predict_until_cutoff(chain.inventory)
    )


def test_late_delivery_model_meets_auc_threshold(spark, folder):
    received_dates_by_order = defaultdict(list)
    for row in crosscheck_rows(folder, "passed_shipments"):
        if row["received_date"]:
            received_dates_by_order[row["po_id"]].append(row["received_date"])
    expected = [
        (
            row["po_id"],
            row["supplier_id"],
            min(received_dates) > row["expected_delivery_date"],
        )
        for row in crosscheck_rows(folder, "current_orders")
        if (received_dates := received_dates_by_order[row["po_id"]])
        and row["expected_delivery_date"]
        if row["order_date"] and row["order_date"] >= date(2024, 5, 1)
    ]
    predictions = queries.late_delivery_model(spark, folder).collect()
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(0 <= row.late_probability <= 1 for row in predictions)
    assert _compute_roc_auc([row[2:] for row in predictions]) >= 0.68


def test_late_delivery_model_ignores_shipments_of_holdout_orders(chain):
    def predict_late_probabilities(shipments_df):
        orders_df = chain.current(ORDERS)
        suppliers_df = chain.rows(SUPPLIERS)
        backtest = risk.backtest_late_delivery(
            orders_df, shipments_df, suppliers_df, date(2024, 5, 1)
        )
        return values(backtest.predictions, "po_id", "late_probability")

    original_df = chain.rows(SHIPMENTS)
    delayed_df = _update_where(
        original_df, "received_date >= '2024-05-01'", received_date="received_date + 9"
    )
    assert_same_rows(
        predict_late_probabilities(delayed_df), predict_late_probabilities(original_df)
    )


@pytest.mark.parametrize(
    "model",
    [
        queries.demand_forecast_model,
        queries.stockout_risk_model,
        queries.late_delivery_model,
        queries.product_demand_segments,
        queries.inventory_anomaly_scores,
    ],
)
def test_model_returns_non_null_output_without_training_data(spark, raw_zone, model):
    folder = raw_zone(
        inventory_daily=[report("2024-06-10")],
        purchase_orders=[
            order(order_date="2024-06-01", expected_delivery_date="2024-06-05")
        ],
        shipments=[shipment(received_date="2024-06-06")],
    )
    (row,) = model(spark, folder).collect()
    assert None not in tuple(row)


def test_lost_sales_match_iterative_proportional_fitting(spark, awkward_feeds):
    reports = {
        key: row
        for key, row in _get_reports_by_key(awkward_feeds).items()
        if key[0] <= LAST_DAY and row["units_sold"] is not None
    }
    days = sorted({key[0] for key in reports})
    pairs = sorted({key[1:] for key in reports})
    sold, in_stock, stockout = np.zeros((3, len(pairs), len(days)))
    for key, row in reports.items():
        cell = pairs.index(key[1:]), days.index(key[0])
        flag = row["stockout_flag"]
        sold[cell], in_stock[cell], stockout[cell] = (
            row["units_sold"],
            flag is False,
            flag is True,
        )

    day_factors = np.ones(len(days))
    for _iteration in range(3000):
        pair_factors = (sold * in_stock).sum(1) / np.maximum(
            in_stock @ day_factors, 1e-300
        )
        day_factors = (sold * in_stock).sum(0) / np.maximum(
            pair_factors @ in_stock, 1e-300
        )
    estimable_mask = stockout * np.outer(in_stock.any(1), in_stock.any(0))
    expected_units = pair_factors * (estimable_mask @ day_factors)
    totals = np.array(
        [estimable_mask.sum(1), (estimable_mask * sold).sum(1), expected_units]
    )

    estimates = queries.lost_sales_estimate(spark, awkward_feeds).collect()
    assert {row[:2]: list(row[2:]) for row in estimates} == {
        pair: pytest.approx(list(expected), rel=1e-6)
        for pair, expected in zip(pairs, totals.T, strict=True)
        if expected[0]
    }


def test_lost_sales_apply_day_factors_and_handle_zeros_and_outlier_dates(
    spark, raw_zone
):
    reports = [
        report("0024-03-01", "S1", sold=1),
        report("2024-03-01", "S1", sold=2),
        report("2024-03-02", "S1", sold=6),
        report("2024-03-01", "S2", sold=5),
        report("2024-03-02", "S2", stock=4, sold=4),
        report("2024-03-03", "S2", stock=0, sold=0),
        report("2024-03-01", "S1", "P2", sold=0),
        report("2024-03-02", "S1", "P2", stock=0, sold=0),
    ]
    estimates_df = queries.lost_sales_estimate(spark, raw_zone(inventory_daily=reports))
    actual = values(
        estimates_df,
        "store_id",
        "stockout_days",
        "sold_units",
        "round(expected_units, 5)",
    )
    assert actual == [("S1", 1, 0, 0), ("S2", 1, 4, 15)]


def test_day_factor_fit_matches_totals_when_one_factor_is_unbounded():
    # The last store-product pair has sales only on a day that no other pair reported.
    sold = np.array([[2, 6, 1, 0], [5, 9, 0, 0], [0, 0, 0, 3]], dtype=float)
    in_stock = np.array([[1, 1, 1, 0], [1, 1, 0, 0], [1, 1, 1, 1]])

    def predict_daily_totals(factors):
        return factors * (sold.sum(1) / (in_stock @ factors) @ in_stock)

    factors = lost_sales.fit_day_factors(sold.sum(0), predict_daily_totals)
    assert predict_daily_totals(factors) == pytest.approx(sold.sum(0), rel=1e-7)


def test_segments_have_exact_features_and_form_compact_clusters(spark, folder):
    observations_by_product = defaultdict(list)
    for (day, _store, product_id), row in _get_reports_by_key(folder).items():
        if row["units_sold"] is not None:
            observations_by_product[product_id].append(
                (row["units_sold"], day.weekday() >= 5, row["stockout_flag"] is True)
            )
    expected = []
    for product_id, observations in observations_by_product.items():
        sold, weekend, stockout = np.array(observations, dtype=float).T
        weekend_share = sold @ weekend / (sold.sum() or 1)
        expected.append(
            (
                product_id,
                np.log1p(sold.mean()),
                np.mean(sold == 0),
                weekend_share,
                stockout.mean(),
            )
        )

    products = queries.product_demand_segments(spark, folder).collect()
    assert_same_rows([row[:5] for row in products], expected)
    features = np.array([row[1:5] for row in products])
    scaled_features = (features - features.mean(0)) / features.std(0)
    segments = np.array([row.segment for row in products])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [scaled_features[segments == segment].mean(0) for segment in range(5)]
    )
    nearest_segments = ((scaled_features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert np.mean(nearest_segments == segments) >= 0.97
    assert ((scaled_features - centroids[segments]) ** 2).sum() <= 0.55 * (
        scaled_features**2
    ).sum()


@pytest.mark.parametrize(
    ("mistake", "signal"),
    [
        ({"price": "price * 100"}, "unusual_price"),
        ({"units_sold": "units_sold * 1000"}, "unusual_sales"),
        ({"demand_forecast": "-1e300"}, "unusual_forecast"),
    ],
)
def test_injected_outliers_are_flagged_as_anomalies(chain, mistake, signal):
    outlier_filter = "event_date = '2024-05-15' AND store_id = 'S2' AND units_sold >= 10 AND price < 500"
    labeled_df = chain.inventory.withColumn(
        "slipped", F.expr(f"({outlier_filter}) IS TRUE")
    )
    scores_df = anomalies.score_anomalies(
        _update_where(labeled_df, "slipped", **mistake)
    )
    scored_rows = scores_df.join(
        labeled_df.select(*INVENTORY.key, "slipped"), list(INVENTORY.key)
    ).collect()

    assert len(scored_rows) == labeled_df.count()
    assert {
        (row.is_anomaly, row.main_signal) for row in scored_rows if row.slipped
    } == {(True, signal)}
    assert np.mean([row.is_anomaly for row in scored_rows if not row.slipped]) < 0.03


def test_suggested_rules_fit_most_rows_and_count_violations(deliver):
    rows = [
        order(
            f"PO-{index:04}",
            product_id=f"P{index % 20}",
            supplier_id=f"V{index % 4}",
            order_qty=str(10 + index % 11),
            status=("Open", "Won't come")[index % 3 == 0],
            order_date=None if index % 5 == 0 else "2024-03-01",
        )
        for index in range(999)
    ]
    rows.append(
        order("oops", product_id="P0", supplier_id="V3", order_qty="5000", status="?")
    )
    orders_df = deliver(purchase_orders=rows).typed(ORDERS)
    suggested_rules = suggestions.suggest_table_rules(orders_df, ORDERS).collect()
    rules = {
        (row.column_name, row.rule_kind): (row.fails_if, row.failing_rows)
        for row in suggested_rules
    }

    assert rules["order_qty", "range"] == ("order_qty NOT BETWEEN 0 AND 30", 1)
    assert rules["status", "allowed_values"] == (
        "status NOT IN ('Open', 'Won\\'t come')",
        1,
    )
    assert rules["po_id", "complete"] == ("po_id IS NULL", 0)
    assert rules["product_id,supplier_id", "dependency"][1] == 1
    assert values(orders_df.filter(rules["po_id", "format"][0]), "po_id") == ["oops"]
    assert not {
        ("order_date", "complete"),
        ("supplier_id,product_id", "dependency"),
    } & set(rules)

    strict_thresholds = suggestions.SuggestionThresholds(max_failing_share=0)
    strict_rules_df = suggestions.suggest_table_rules(
        orders_df, ORDERS, strict_thresholds
    )
    assert values(strict_rules_df, "sum(failing_rows)") == [0]


def test_suggested_conditions_match_reported_failure_counts(
    spark, simulated_feeds, chain
):
    suggested_rules = queries.suggest_quality_rules(spark, simulated_feeds).collect()
    for table in (INVENTORY, ORDERS, SHIPMENTS):
        rules = [rule for rule in suggested_rules if rule.table_name == table.name]
        failure_flags = (
            chain.rows(table).selectExpr(*(rule.fails_if for rule in rules)).collect()
        )
        failure_counts = [
            column.count(True) for column in zip(*failure_flags, strict=True)
        ]
        assert rules and failure_counts == [rule.failing_rows for rule in rules]
