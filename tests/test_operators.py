"""Test that operators match brute-force results and distribute hot keys across tasks."""

import random
import statistics
from collections import Counter
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count_if, expr

from stockwarden.operators import duplicates, ordered, sized, skew
from stockwarden.operators.rows import max_row_per_key, combine_single_rows
from stockwarden.sources.scratch import materialize
from tests.helpers import assert_same_rows, values

KEY = ("day", "store")
ROWS = 900_000
HOT_ROWS = ROWS // 3


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast disabled and one task per shuffle partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "31")
    return session


@pytest.fixture(params=["spark", "cluster"])
def either_session(request):
    return request.getfixturevalue(request.param)


def _create_skewed_df(session, hot_store):
    """Create one month of rows where a third share a hot key and the rest have unique keys."""
    return session.range(ROWS, numPartitions=12).selectExpr(
        "date_add(DATE'2024-03-01', int(if(id % 3 = 0, 0, id % 31))) AS day",
        f"if(id % 3 = 0, {hot_store}, id) AS store",
    )


def _measure_task_sizes(df, condition):
    """Return the largest task's row count and the total number of rows matching a SQL condition."""
    grouped_by_task = df.selectExpr(
        "spark_partition_id() AS task", f"{condition} AS counted"
    ).groupBy("task")
    task_counts = grouped_by_task.agg(F.count("*"), count_if("counted")).collect()
    return max(size for _task, size, _count in task_counts), sum(
        count for *_, count in task_counts
    )


def _make_mixed_key_rows():
    rng = random.Random(3)
    days = (
        None,
        date(1, 1, 1),
        date(2024, 1, 31),
        date(2024, 2, 1),
        date(9999, 12, 31),
    )
    keys = [
        (rng.choice(days), rng.choice((None, *map(str, range(80)))))
        for _row in range(400)
    ]
    keys += [(None, None)] * 900 + [(days[2], "hot")] * 900
    return [(*key, index) for index, key in enumerate(keys)]


@pytest.mark.parametrize(
    "flag", [duplicates.flag_repeated, duplicates.flag_repeated_by_month]
)
def test_duplicate_keys_are_flagged_with_null_safe_equality(
    either_session, monkeypatch, flag
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    rows = _make_mixed_key_rows()
    key_counts = Counter(row[:2] for row in rows)
    df = either_session.createDataFrame(rows, "day date, store string, number int")
    flagged_df = flag(materialize(df), KEY, "repeated")
    assert_same_rows(
        flagged_df.collect(), [(*row, key_counts[row[:2]] > 1) for row in rows]
    )


def test_keeps_only_rows_with_unique_keys(either_session):
    rows = _make_mixed_key_rows()
    key_counts = Counter(row[:2] for row in rows)
    df = either_session.createDataFrame(rows, "day date, store string, number int")
    unique_df = duplicates.keep_unique_key_rows(
        materialize(df), KEY, cluster_by=["store"]
    )
    assert_same_rows(
        unique_df.collect(), [row for row in rows if key_counts[row[:2]] == 1]
    )


@pytest.mark.parametrize("hot_store", ["-1", "NULL"])
@pytest.mark.parametrize(
    "flag", [duplicates.flag_repeated, duplicates.flag_repeated_by_month]
)
def test_duplicate_flagging_distributes_hot_key_across_tasks(
    cluster, monkeypatch, flag, hot_store
):
    monkeypatch.setattr(duplicates, "MAX_ROWS_PER_PART", 10_000)
    max_task_rows, duplicate_count = _measure_task_sizes(
        flag(_create_skewed_df(cluster, hot_store), KEY, "repeated"), "repeated"
    )
    assert duplicate_count == HOT_ROWS
    assert max_task_rows < HOT_ROWS / 2


@pytest.mark.parametrize(
    "flag", [duplicates.flag_repeated, duplicates.flag_repeated_by_month]
)
def test_hot_key_in_single_small_file_is_distributed_with_default_config(spark, flag):
    row_count = 2 * skew.MAX_UNSAMPLED_ROWS
    single_key_df = spark.range(row_count, numPartitions=1).selectExpr(
        "DATE'2024-03-01' day", "'S1' store"
    )
    materialized_df = materialize(single_key_df)
    assert skew.fits_broadcast(materialized_df) and not skew.fits_single_task(
        materialized_df
    )
    max_task_rows, duplicate_count = _measure_task_sizes(
        flag(materialized_df, KEY, "repeated"), "repeated"
    )
    assert duplicate_count == row_count and max_task_rows < row_count / 4


def test_frequent_keys_that_skew_cluster_column_are_filtered_before_shuffle(cluster):
    df = _create_skewed_df(cluster, "-1").withColumn(
        "day", expr("monotonically_increasing_id() % 100")
    )
    assert values(skew.find_hot_keys(df, KEY), "store") == []
    assert values(skew.find_frequent_keys(df, KEY), "store") == [-1] * 100
    assert (
        duplicates.keep_unique_key_rows(df, KEY, cluster_by=["store"]).count()
        == ROWS - HOT_ROWS
    )


@pytest.mark.parametrize(("hot_store", "hot_matches"), [("-1", HOT_ROWS), ("NULL", 0)])
def test_skew_aware_join_distributes_hot_key_across_tasks(
    cluster, hot_store, hot_matches
):
    lookup_df = cluster.range(-1, 3).selectExpr("id AS store", "true AS known")
    joined_df = skew.skew_aware_join(
        _create_skewed_df(cluster, hot_store), lookup_df, ["store"]
    )
    max_task_rows, match_count = _measure_task_sizes(joined_df, "known")
    assert match_count == hot_matches + 2
    assert max_task_rows < HOT_ROWS / 2


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    df = cluster.createDataFrame(
        _make_mixed_key_rows(), "day date, store string, number int"
    )
    lookup_df = cluster.createDataFrame(
        [("hot", 1), ("7", 2), (None, 3)], "store string, size int"
    )
    expected_df = df.join(lookup_df, "store", how)
    assert_same_rows(
        skew.skew_aware_join(df, lookup_df, ["store"], how).collect(),
        expected_df.collect(),
    )


def test_rare_and_hot_keys_are_each_aggregated_once(cluster, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    df = materialize(
        cluster.createDataFrame(
            _make_mixed_key_rows(), "day date, store string, number int"
        )
    )
    key_counts = Counter(row[:2] for row in _make_mixed_key_rows())
    for probe_df in (None, df.select("store")):
        counts_df = sized.aggregate_high_cardinality(
            df, KEY, 5, probe_df, copies="count(*)"
        )
        assert_same_rows(
            counts_df.collect(), [(*key, count) for key, count in key_counts.items()]
        )


def test_key_sampling_is_deterministic(cluster):
    first_df, second_df = (
        skew.sample_key_counts(cluster.range(5000), ["id"]) for _attempt in range(2)
    )
    assert values(first_df, "id") == values(second_df, "id")


@pytest.fixture(scope="module")
def series():
    """Return one group that spans many range partitions, plus small groups of 1 to 11 values."""
    rng = random.Random(5)
    lengths = {"hot": 600} | {f"g{length}": length for length in range(1, 12)}
    return {
        group: rng.choices(range(-9, 60), k=length) for group, length in lengths.items()
    }


@pytest.fixture(scope="module")
def series_rows(cluster, series):
    rows = [
        (name, *entry)
        for name, amounts in series.items()
        for entry in enumerate(amounts)
    ]
    random.Random(6).shuffle(rows)
    return cluster.createDataFrame(rows, "name string, place int, amount bigint")


def test_row_numbers_are_consecutive_across_partitions(series_rows):
    numbered_df = ordered.with_row_number(series_rows, ["name", "place"], "number")
    row_numbers = [
        number for *_sort_key, number in values(numbered_df, "name", "place", "number")
    ]
    assert row_numbers == list(range(1, series_rows.count() + 1))


def test_running_totals_accumulate_across_partitions(series, series_rows):
    totals_df = ordered.with_running_totals(
        series_rows, ["name"], ["place"], ["amount"]
    )
    expected = [
        (name, position, amounts[position], running_total, sum(amounts))
        for name, amounts in series.items()
        for position, running_total in enumerate(accumulate(amounts))
    ]
    assert_same_rows(totals_df.collect(), expected)


@pytest.mark.parametrize("reach", [1, 7, 50])
def test_lookback_spans_partitions_even_when_window_exceeds_partition_size(
    series, series_rows, reach
):
    def build_lookback_columns(window):
        return {"before": collect_list("amount").over(window.rowsBetween(-reach, -1))}

    lookback_df = ordered.with_lookback_columns(
        series_rows, ["name"], ["place"], reach, build_lookback_columns
    )
    expected = [
        (name, position, amount, amounts[max(position - reach, 0) : position])
        for name, amounts in series.items()
        for position, amount in enumerate(amounts)
    ]
    assert_same_rows(lookback_df.collect(), expected)


def test_median_is_exact_and_skips_nulls(series, series_rows):
    nulls_df = series_rows.selectExpr(
        "if(place = 0, 'empty', name)", "place", "bigint(NULL)"
    )
    medians_df = ordered.exact_median(
        series_rows.union(nulls_df), ["name"], "amount", "median"
    )
    expected = {name: statistics.median(amounts) for name, amounts in series.items()}
    assert dict(medians_df.collect()) == expected


def test_max_row_per_key_ranks_null_lowest_and_compares_left_to_right(spark):
    rows = [("a", None, 9, 1), ("a", "x", 1, 1), ("a", "x", 2, 1)]
    rows += [("b", "z", 0, 1), ("b", "", 0, 2)]
    df = spark.createDataFrame(rows, "id string, label string, size int, time int")
    max_rows_df = max_row_per_key(df, ["id"], first_by=["time"])
    assert_same_rows(max_rows_df.collect(), [("a", "x", 2, 1), ("b", "", 0, 2)])


def test_combine_single_rows_concatenates_columns(spark):
    left_df = spark.sql("SELECT 1 AS a, string(NULL) AS b")
    right_df = spark.sql("SELECT 'x' AS c")
    assert combine_single_rows(left_df, right_df).collect() == [(1, None, "x")]
