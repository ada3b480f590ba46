"""Tests for streaming jobs: mid-batch failure recovery, side outputs and state eviction."""

import itertools
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stockwarden.operators import skew
from stockwarden.quality.delivery import Delivery
from stockwarden.streaming.backfill import backfill
from stockwarden.streaming.intake import Deduplication, Routing, RuleFailureCounts
from stockwarden.streaming.matching import ShipmentMatching
from stockwarden.streaming.stock import CurrentStock, DailyStockouts
from tests.feeds import landing_timestamp, order, report, shipment, write_feed
from tests.helpers import data_files, stopping_at, values

_FILE_COUNTER = itertools.count()


@pytest.fixture
def new_job(spark, deliver, tmp_path):
    job_dirs = [str(tmp_path / name) for name in ("landing", "output", "checkpoint")]
    return lambda job_class, **options: job_class(
        spark, *job_dirs, deliver().typed, **options
    )


def _write_landing_file(job, rows, feed="inventory_daily"):
    path = Path(job.landing, f"{feed}.parquet", f"{next(_FILE_COUNTER)}.parquet")
    write_feed(path, feed, rows)


def _make_landed_report(event_date, landing_date, **overrides):
    return report(event_date, landed_at=landing_timestamp(landing_date), **overrides)


def _fail_and_resume(job, table, damage="all"):
    """Fail the job after it writes to `table` but before it commits the batch, then restart it."""
    with stopping_at(table.path, damage), pytest.raises(StreamingQueryException):
        job.run_available()
    job.run_available()


def _read_state_store(job, query, **options):
    return (
        job.spark.read.format("statestore")
        .options(**options)
        .load(f"{job.checkpoint}/{query}")
    )


def test_routing_stores_every_report_exactly_once(new_job):
    job = new_job(Routing, files_per_batch=1)
    _write_landing_file(
        job, [report("2024-02-01"), report("2024-03-01"), report(price="0")]
    )
    _write_landing_file(job, [report("2024-03-01"), report(None)])
    _fail_and_resume(job, job.curated, "part")
    assert values(job.result(), "zone", "month", "failure_reason", "row_count") == [
        ("curated", 2, "", 1),
        ("curated", 3, "", 2),
        ("quarantine", None, "event_date_not_null", 1),
        ("quarantine", 3, "price_positive", 1),
    ]
    assert set(values(job.curated.read(), "batch_id")) == {0, 1}


def test_backfill_replays_rows_in_order_and_is_restartable(new_job, deliver):
    days = ["2024-03-21", "2024-03-01", "2024-03-11"]
    job = new_job(Routing)
    history = deliver(inventory_daily=[_make_landed_report(day, day) for day in days])
    with stopping_at(job.curated.path), pytest.raises(StreamingQueryException):
        backfill(job, history, days_per_batch=10)
    backfill(job, history, days_per_batch=10)
    assert values(job.curated.read(), "batch_id", "day(event_date)") == [
        (0, 1),
        (1, 11),
        (2, 21),
    ]


@pytest.mark.parametrize("kind", [Deduplication, DailyStockouts, ShipmentMatching])
def test_backfill_with_one_file_per_batch_drops_no_rows(
    spark, raw_zone, tmp_path, kind
):
    days = [str(date(2024, 1, 1) + timedelta(days=i * 77 % 180)) for i in range(180)]
    raw_dir = raw_zone(
        inventory_daily=[_make_landed_report(day, day) for day in days],
        purchase_orders=[order(day, landed_at=landing_timestamp(day)) for day in days],
        shipments=[
            shipment(day, day, landed_at=landing_timestamp(day, 99)) for day in days
        ],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    history = Delivery.from_parquet(session, raw_dir)
    job_dirs = [str(tmp_path / name) for name in ("landing", "output", "checkpoint")]
    job = kind(session, *job_dirs, history.typed, files_per_batch=1)
    backfill(job, history, days_per_batch=1000)
    assert len(data_files(job.landing)) == 4 * len(job.feeds)
    assert job.result().dropna().count() == job.result().count() == 180


def test_backfill_state_is_bounded_by_window_plus_one_batch(new_job, deliver):
    days = [str(date(2024, 1, 1) + timedelta(days=i)) for i in range(55)]
    job = new_job(Deduplication)
    backfill(
        job,
        deliver(inventory_daily=[_make_landed_report(day, day) for day in days]),
        days_per_batch=14,
    )
    last_batch = max(values(job.first_copies.read(), "batch_id"))
    state_sizes = [
        _read_state_store(job, "first_copies", batchId=batch).count()
        for batch in (2, last_batch)
    ]
    assert max(state_sizes) <= 17 + 14 and job.result().count() == 55


def test_rows_behind_watermark_go_to_side_output(new_job):
    job = new_job(Deduplication)
    for day in ("2024-06-01", "2024-01-01", "2024-05-16", "2024-05-17"):
        _write_landing_file(job, [_make_landed_report(day, day)])
        job.run_available()
    assert values(job.result(), "string(event_date)") == [
        "2024-01-01",
        "2024-05-17",
        "2024-06-01",
    ]
    assert values(job.set_aside.read(), "string(event_date)") == ["2024-05-16"]


def test_deduplication_keeps_first_occurrence_and_evicts_expired_state(new_job):
    job = new_job(Deduplication)
    _write_landing_file(
        job,
        [_make_landed_report("2024-03-01", "2024-03-02")] * 3
        + [_make_landed_report("2031-01-01", "2024-03-02")],
    )
    job.run_available()
    reformatted_duplicate = _make_landed_report("2024-3-1", "2024-03-15", price="4.990")
    _write_landing_file(
        job,
        [
            reformatted_duplicate,
            _make_landed_report("2024-03-01", "2024-03-15", sold=3),
        ],
    )
    _fail_and_resume(job, job.first_copies)
    _write_landing_file(
        job,
        [
            _make_landed_report("2024-03-01", "2024-04-02"),
            _make_landed_report("2024-04-01", "2024-04-02"),
        ],
    )
    job.run_available(flush=True)

    deduplicated_rows = values(job.result(), "string(event_date)", "units_sold")
    assert deduplicated_rows == [
        ("2024-03-01", 2),
        ("2024-03-01", 3),
        ("2024-04-01", 2),
    ]
    assert values(job.set_aside.read(), "string(event_date)") == [
        "2024-03-01",
        "2031-01-01",
    ]
    assert values(_read_state_store(job, "first_copies"), "string(key.event_date)") == [
        "2024-04-01"
    ]


@pytest.mark.parametrize("sieve_rows", [0, 1000])
def test_deduplication_state_is_keyed_by_day_not_report(
    new_job, monkeypatch, sieve_rows
):
    monkeypatch.setattr(Deduplication, "MAX_SIEVE_ROWS", sieve_rows, raising=False)
    job = new_job(Deduplication)
    reports = [
        _make_landed_report("2024-03-01", "2024-03-02", product=f"P{n}", price=None)
        for n in range(40)
    ]
    for rows in (reports[:20], reports[10:30], [*reports, reports[0] | {"price": "1"}]):
        _write_landing_file(job, rows)
        job.run_available()
    assert Counter(values(job.first_copies.read(), "batch_id")) == {0: 20, 1: 10, 2: 11}
    assert _read_state_store(job, "first_copies").count() == 1


def test_rule_failures_are_counted_once_for_late_data(new_job):
    job = new_job(RuleFailureCounts)
    _write_landing_file(
        job,
        [
            _make_landed_report("2024-03-01", "2024-03-02"),
            _make_landed_report("2024-06-01", "2024-06-02"),
        ],
    )
    job.run_available()
    _write_landing_file(
        job, [_make_landed_report("2024-03-01", "2024-03-02", price="0")]
    )
    _fail_and_resume(job, job.counts)
    price_rule_df = job.result().filter("rule_name = 'price_positive'")
    assert values(
        price_rule_df,
        "string(landing_date)",
        "checked_rows",
        "failed_row_count",
        "status",
    ) == [
        ("2024-03-02", 2, 1, "FAIL"),
        ("2024-06-02", 1, 0, "PASS"),
    ]


def test_daily_stockouts_is_stateless_and_future_dates_do_not_make_reports_late(
    new_job,
):
    job = new_job(DailyStockouts)
    initial_dates = [
        ("2024-03-01", "2024-03-02"),
        ("2031-01-01", "2024-03-02"),
        ("2024-03-08",) * 2,
    ]
    _write_landing_file(job, [_make_landed_report(*dates) for dates in initial_dates])
    job.run_available(flush=True)
    _write_landing_file(
        job,
        [
            _make_landed_report("2024-03-01", "2024-03-08", sold=10),
            _make_landed_report("2024-03-01", "2024-03-09"),
        ],
    )
    _fail_and_resume(job, job.rates, "part")
    march_files = data_files(job.rates.path)
    _write_landing_file(job, [_make_landed_report("2024-04-01", "2024-04-02")])
    job.run_available(flush=True)

    rates = values(job.result(), "string(event_date)", "total_records", "stockout_rate")
    assert rates == [("2024-03-01", 2, 0.5), ("2024-03-08", 1, 0), ("2024-04-01", 1, 0)]
    assert values(job.untimely.read(), "string(event_date)") == [
        "2024-03-01",
        "2031-01-01",
    ]
    assert march_files < data_files(job.rates.path)
    assert not Path(job.checkpoint, "daily_stockouts", "state").exists()


def test_late_report_does_not_overwrite_newer_stock(new_job):
    job = new_job(CurrentStock, compact_every=2)
    _write_landing_file(
        job,
        [
            _make_landed_report("2024-03-05", "2024-03-06", product=product_id)
            for product_id in ("P1", "P2")
        ],
    )
    job.run_available()
    older = _make_landed_report("2024-03-04", "2024-03-09")
    newer = _make_landed_report("2024-03-08", "2024-03-09", stock=5)
    _write_landing_file(
        job,
        [
            older | {"product_id": "P2"},
            newer,
            _make_landed_report("2031-01-01", "2024-03-09"),
        ],
    )
    _fail_and_resume(job, job.stock, "part")
    stock = values(job.result(), "product_id", "string(event_date)", "needs_reorder")
    assert stock == [("P1", "2024-03-08", True), ("P2", "2024-03-05", False)]

    compacted_files = data_files(job.stock.path)
    _write_landing_file(job, [_make_landed_report("2024-03-09", "2024-03-10")])
    job.run_available()
    assert values(job.result(), "product_id", "day(event_date)") == [
        ("P1", 9),
        ("P2", 5),
    ]
    assert data_files(job.stock.path) == compacted_files


def test_unmatched_shipment_is_buffered_until_join_window_expires(new_job, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    job = new_job(ShipmentMatching)
    arrival = {"landed_at": landing_timestamp("2024-03-01")}
    _write_landing_file(job, [shipment("early", "O1", **arrival)] * 1000, "shipments")
    _write_landing_file(
        job,
        [shipment("too early", "O2", **arrival), shipment("blank", " ", **arrival)],
        "shipments",
    )
    job.run_available(flush=True)
    assert values(job.result(), "shipment_id", "matched") == [("blank", False)]
    assert (
        _read_state_store(job, "matches", joinSide="left")
        .filter("value.po_id = ' '")
        .isEmpty()
    )

    on_time = {"landed_at": landing_timestamp("2024-03-31")}
    too_late = {"landed_at": landing_timestamp("2024-03-31", 4)}
    orders = [order("O1", **on_time), order(" ", **on_time), order("O2", **too_late)]
    _write_landing_file(job, orders, "purchase_orders")
    _fail_and_resume(job, job.matches)
    assert Counter(values(job.result(), "shipment_id", "matched")) == {
        ("blank", False): 1,
        ("early", True): 1000,
    }

    job.advance_clock(landing_timestamp("2024-06-01"))
    job.run_available(flush=True)
    assert values(job.result().filter("NOT matched"), "shipment_id") == [
        "blank",
        "too early",
    ]
    for side in ("left", "right"):
        assert (
            _read_state_store(job, "matches", joinSide=side)
            .filter("value.po_id <> ''")
            .isEmpty()
        )

    _write_landing_file(job, [shipment("forgotten", "O1", **arrival)], "shipments")
    job.run_available()
    assert values(job.overtaken.read(), "feed", "shipment_id") == [
        ("shipments", "forgotten")
    ]
    assert job.result().count() == 1002


def test_salting_order_id_does_not_duplicate_join_output(new_job, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    job = new_job(ShipmentMatching)
    for day in ("2024-01-01", "2024-04-01"):
        _write_landing_file(
            job,
            [order("O1", landed_at=landing_timestamp(day))] * 700,
            "purchase_orders",
        )
    in_window = {"landed_at": landing_timestamp("2024-04-02")}
    out_of_window = {"landed_at": landing_timestamp("2024-06-01")}
    _write_landing_file(
        job,
        [shipment("near", **in_window), *[shipment("far", **out_of_window)] * 2],
        "shipments",
    )
    job.finish()
    match_results = values(job.result(), "shipment_id", "matched")
    assert match_results == [("far", False)] * 2 + [("near", True)] * 700
    (num_salts,) = values(job.spark.read.parquet(f"{job.checkpoint}/busy_ids"), "salts")
    assert num_salts > 2


def test_newly_hot_key_is_salted_and_still_joins_to_its_order(new_job, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    job = new_job(ShipmentMatching)
    later_arrival = {"landed_at": landing_timestamp("2024-03-20")}
    _write_landing_file(
        job, [order("O1"), order("O2", **later_arrival)], "purchase_orders"
    )
    _write_landing_file(job, [shipment("first", "O1", **later_arrival)], "shipments")
    job.run_available(flush=True)

    for shipment_id, day in (
        ("near", "2024-04-01"),
        ("near", "2024-03-31"),
        ("far", "2024-04-02"),
    ):
        _write_landing_file(
            job,
            [shipment(shipment_id, "O1", landed_at=landing_timestamp(day))] * 700,
            "shipments",
        )
    _fail_and_resume(job, job.matches)
    salts = values(
        _read_state_store(job, "matches", joinSide="left"), "value.shipment_salt"
    )
    assert max(Counter(salts).values()) <= 701
    job.finish()
    match_counts = Counter(values(job.result(), "shipment_id", "matched"))
    assert match_counts == {
        ("first", True): 1,
        ("near", True): 1400,
        ("far", False): 700,
    }


def test_run_every_stops_on_first_failure_and_restores_session_conf(spark, new_job):
    job = new_job(Deduplication)
    original_conf = spark.conf.getAll
    _write_landing_file(job, [report()])
    with stopping_at(job.first_copies.path), pytest.raises(StreamingQueryException):
        job.run_every("1 second")
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf
