"""Tests for the Pfair fairness guarantee on single-period schedules and full data mixes."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwarden.llm.mixing import (
    MAX_PERIOD,
    MixTargets,
    mix_documents,
    schedule_pfair_period,
    schedule_mix,
    compute_tempered_targets,
    to_integer_shares,
)
from tests.helpers import values
from tests.llm import corpora


def create_documents_with_sources(spark, **sizes: int):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return corpora.create_documents_df(
        spark, [(doc_id, "text") for doc_id in range(len(sources))], source=sources
    )


@given(st.lists(st.integers(0, 40), max_size=12))
@settings(deadline=None, database=None)
def test_pfair_lag_stays_below_one_block(shares):
    period = sum(shares)
    schedule = schedule_pfair_period(shares)
    assert sorted(slot for slots in schedule for slot in slots) == list(range(period))
    for share, slots in zip(shares, schedule, strict=True):
        for elapsed in range(1, period + 1):
            assert (
                abs(
                    sum(slot < elapsed for slot in slots)
                    - Fraction(share * elapsed, period)
                )
                < 1
            )


def test_converts_weights_to_small_integer_shares():
    assert to_integer_shares([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert to_integer_shares([0, 0]) == [0, 0]
    assert MAX_PERIOD - 2 <= sum(to_integer_shares([2**0.5, 1])) <= MAX_PERIOD
    with pytest.raises(ValueError, match="negative"):
        to_integer_shares([1, -1])


def test_mix_follows_target_weights_until_a_source_is_exhausted(large_scale_spark):
    docs = create_documents_with_sources(
        large_scale_spark, web=900, books=120, code=400, spam=10
    )
    weights = {"web": 0.5, "books": 0.3, "code": 0.2}
    rows = schedule_mix(
        docs, MixTargets(weights | {"absent": 9}), block_size=4
    ).collect()

    selected_rows = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert [row.position for row in selected_rows] == list(range(len(selected_rows)))
    counts: Counter = Counter()
    for length, row in enumerate(selected_rows, start=1):
        counts[row.document.source] += 1
        assert row.release <= row.slot < row.deadline
        assert row.target_weight == weights[row.document.source]
        assert all(
            abs(counts[source] - weight * length) < 4
            for source, weight in weights.items()
        )
    assert (len(rows), counts["books"], counts["spam"]) == (1430, 120, 0)


def test_order_depends_on_seed_but_not_on_partitioning(spark):
    def get_mixed_doc_ids(docs, seed):
        return [
            row.doc_id
            for row in mix_documents(docs, MixTargets({"a": 2}, 1), 2, seed).collect()
        ]

    docs = create_documents_with_sources(spark, a=40, b=10, c=10)
    baseline = get_mixed_doc_ids(docs, seed=0)
    assert sorted(baseline) == list(range(60))
    assert (
        get_mixed_doc_ids(docs.repartition(3), seed=0)
        == baseline
        != get_mixed_doc_ids(docs, seed=1)
    )


def test_tiny_source_does_not_truncate_tempered_mix(spark):
    docs = create_documents_with_sources(
        spark, hot=3000, b=1500, c=1500, small=12, tiny=1, tinier=1
    )
    targets = compute_tempered_targets(docs)
    assert list(targets.weights) == ["b", "c", "hot", "small"]
    assert targets.weights["hot"] / targets.weights["b"] == pytest.approx(2**0.5)
    counts = Counter(values(mix_documents(docs, targets), "source"))
    assert counts.total() >= 0.8 * 6014 and counts["hot"] < 2200


def test_tempered_mix_keeps_long_tail_and_downsamples_dominant_source(spark):
    docs = create_documents_with_sources(
        spark, hot=10_000, **{f"tail{i}": 10 for i in range(2000)}
    )
    counts = Counter(
        values(mix_documents(docs, compute_tempered_targets(docs)), "source")
    )
    assert (counts.pop("hot"), counts.total()) == (pytest.approx(4000, abs=8), 20_000)


def test_low_weight_sources_each_follow_their_target_weight(large_scale_spark):
    sizes = {
        f"tail{i}": size for i, size in enumerate([1] * 6000 + [2, 3, 4, 9, 25] * 60)
    }
    sizes["hot"] = 400
    docs = create_documents_with_sources(large_scale_spark, **sizes)
    selected_df = schedule_mix(docs, compute_tempered_targets(docs, budget=0.5)).filter(
        "selected"
    )
    sqrt_size_sum = sum(size**0.5 for size in sizes.values())
    counts = Counter()
    for position, row in enumerate(
        sorted(selected_df.collect(), key=lambda row: row.position)
    ):
        source = row.document.source
        assert row.target_weight == pytest.approx(
            sizes[source] ** 0.5 / sqrt_size_sum, rel=0.02
        )
        assert row.release <= row.slot < row.deadline and row.position == position
        assert abs(counts[source] - row.target_weight * position) < (
            8 if source == "hot" else 1.1
        )
        counts[source] += 1
    assert counts.keys() == sizes.keys()


def test_includes_source_weighted_below_one_slot_per_period(spark):
    source_expr = "if(id > 0, 'web', NULL) AS source"
    docs = spark.range(10 * MAX_PERIOD).selectExpr(
        "id AS doc_id", "'' AS text", source_expr
    )
    assert (
        mix_documents(docs, compute_tempered_targets(docs))
        .filter("source IS NULL")
        .count()
        == 1
    )


def test_mix_preserves_edge_case_rows(spark):
    rows = corpora.edge_case_documents()
    docs = corpora.create_documents_df(
        spark, rows, source=[None, "", "a'\"b"] * (len(rows) // 3)
    )
    mixed_df = mix_documents(docs, compute_tempered_targets(docs))
    assert sorted(values(mixed_df, "doc_id", "text"), key=repr) == sorted(
        rows, key=repr
    )
    corpora.assert_extra_columns_preserved(mixed_df)


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_with_sources(spark)
    assert schedule_mix(docs, compute_tempered_targets(docs)).collect() == []
