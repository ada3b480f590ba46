"""Tests for the sharded trie against a dict-based model, and its integer codecs against arrays."""

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwarden.llm import queries
from stockwarden.llm.elias_fano import EliasFano, encode
from stockwarden.llm.lm_scoring import score_documents
from stockwarden.llm.lm_training import (
    DISCOUNTS,
    STRENGTH,
    LanguageModel,
    train_language_model,
)
from stockwarden.llm.ngram_blocks import (
    distinct_columns,
    pack_integers,
    unpack_integers,
)
from tests.helpers import values
from tests.llm import corpora

integers = st.one_of(st.integers(0, 300), st.integers(0, 2**63 - 1))


def quantize_probability(probability: float) -> float:
    return 2 ** -((round(36 * math.sqrt(-math.log2(min(probability, 1)))) / 36) ** 2)


class ReferenceModel:
    def __init__(
        self, texts: Iterable[str | None], discounts: Sequence[float] = DISCOUNTS
    ):
        self.discounts = discounts
        self.counts = Counter(
            tokens[start : start + order]
            for tokens in map(self.marked, texts)
            for order in range(1, len(discounts) + 2)
            for start in range(len(tokens) - order + 1)
        )
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        unigram_counts = [
            count
            for ngram, count in self.counts.items()
            if len(ngram) == 1 and ngram != (0,)
        ]
        self.tokens = sum(unigram_counts)
        self.outcomes = sum(unigram_counts) + len(unigram_counts) + 1

    @staticmethod
    def marked(text: str | None) -> tuple:
        return 0, *corpora.split_words(corpora.ascii_lower(text)), 1

    def score(self, text: str | None) -> tuple:
        tokens = self.marked(text)
        n_known = 0
        base_score = 0.0
        score = 0.0
        for pos in range(1, len(tokens)):
            n_known += tokens[pos : pos + 1] in self.counts
            probability = (self.counts[tokens[pos : pos + 1]] + 1) / self.outcomes
            base_score += math.log10(probability)
            for depth, discount in enumerate(self.discounts[:pos], start=1):
                context = tokens[pos - depth : pos]
                normalizer = self.counts[context] + STRENGTH
                probability *= quantize_probability(
                    (discount * self.followers[context] + STRENGTH) / normalizer
                )
                if (
                    discounted_count := self.counts[tokens[pos - depth : pos + 1]]
                    - discount
                ) > 0:
                    probability = min(
                        probability
                        + quantize_probability(discounted_count / normalizer),
                        1,
                    )
            score += math.log10(probability)
        return len(tokens) - 1, n_known, base_score, score


@given(st.lists(integers, min_size=1), st.lists(integers))
@settings(deadline=None, database=None, max_examples=300)
def test_elias_fano_access_and_search_match_sorted_array(numbers, extra_targets):
    sorted_numbers = np.sort(np.array(numbers))
    targets = np.array([*numbers, *extra_targets])
    encoded = EliasFano.over(encode(sorted_numbers))
    assert encoded[np.arange(len(sorted_numbers))].tolist() == sorted_numbers.tolist()
    assert (
        encoded.successor(targets).tolist()
        == np.searchsorted(sorted_numbers, targets).tolist()
    )
    assert (encoded.find(targets) >= 0).tolist() == [
        target in numbers for target in targets.tolist()
    ]


def test_elias_fano_overhead_is_about_two_bits_per_value():
    assert encode(np.arange(0, 256 * 10_000, 256) + 256).nbytes * 8 < 10.1 * 10_000


@given(st.lists(st.lists(integers)))
@settings(deadline=None, database=None)
def test_integer_packing_round_trips_for_any_blocks(blocks):
    flat = np.array([number for block in blocks for number in block], np.int64)
    packed = pack_integers(flat, np.array(list(map(len, blocks)), np.int64))
    assert unpack_integers(packed).tolist() == flat.tolist()
    assert [
        unpack_integers(packed[i : i + 1]).tolist() for i in range(len(blocks))
    ] == blocks


def test_long_ngrams_with_large_vocabulary_do_not_overflow():
    ngrams = np.random.default_rng(8).choice([0, 1, 2**30 - 1], (5, 500))
    distinct, inverse = distinct_columns(ngrams, 2**30)
    assert (distinct == np.unique(ngrams, axis=1)).all() and (
        distinct[:, inverse] == ngrams
    ).all()


def test_query_matches_reference_model_and_beats_unigram_baseline(spark, small_feeds):
    texts = corpora.read_column_by_doc_id(small_feeds)
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows = queries.language_model_scores(spark, small_feeds).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.tokens,
        )
        scores = row.n_tokens, row.n_known, row.base_score, row.score
        assert scores == pytest.approx(reference.score(texts[row.doc_id]))
    assert np.median([row.score - row.base_score for row in rows if row.held_out]) > 0


@pytest.mark.parametrize("discounts", [DISCOUNTS, (0.75,), (0.5, 0.7, 0.9)])
def test_splitting_hot_contexts_across_shards_preserves_scores(
    spark, tmp_path, discounts
):
    def generate_skewed_text(seed: int) -> str:
        return corpora.generate_text(seed, seed % 25, 40 + seed).replace(
            " ", " of The ", seed % 13
        )

    train_texts = [generate_skewed_text(seed) for seed in range(400)]
    eval_texts = [generate_skewed_text(seed) for seed in range(350, 480)]
    model_dir = str(tmp_path / "the model")
    train_df = corpora.create_documents_df(
        spark, list(enumerate(train_texts))
    ).repartition(3)
    train_language_model(train_df, model_dir, discounts, shard_size=150)
    model = LanguageModel.open(spark, model_dir)
    assert Counter(model.splitters[:, 0].tolist()).most_common(1)[0][1] > 1

    scored_df = score_documents(
        corpora.create_documents_df(spark, list(enumerate(eval_texts))).repartition(2),
        model,
    )
    reference = ReferenceModel(train_texts, discounts)
    expected = [
        (doc_id, *reference.score(text)) for doc_id, text in enumerate(eval_texts)
    ]
    assert np.array(sorted(scored_df.collect())) == pytest.approx(np.array(expected))


def test_text_probabilities_sum_to_one(spark):
    train_texts = ["", "", "", "", "a", "a", "b", "a b"] * 50
    model = train_language_model(
        corpora.create_documents_df(spark, list(enumerate(train_texts)))
    )
    texts = longest_texts = [""]
    for _ in range(7):
        longest_texts = [
            f"{text} {word}" for text in longest_texts for word in ("a", "b", "unknown")
        ]
        texts = texts + longest_texts
    scored_df = score_documents(
        corpora.create_documents_df(spark, list(enumerate(texts))), model
    )
    assert values(scored_df, "sum(pow(10, score))") == pytest.approx([1], abs=0.03)


def test_trains_on_and_scores_edge_case_documents(spark):
    rows = corpora.edge_case_documents()
    docs_df = corpora.create_documents_df(spark, rows)
    reference = ReferenceModel(text for _, text in rows)
    actual = score_documents(docs_df, train_language_model(docs_df)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    expected = sorted(reference.score(text) for _, text in rows)
    assert np.array(sorted(row[1:] for row in actual)) == pytest.approx(
        np.array(expected)
    )


def test_handles_empty_training_or_scoring_input(spark):
    empty_df = corpora.create_documents_df(spark, [])
    docs_df = corpora.create_documents_df(spark, [(1, "a b")])
    assert list(
        map(tuple, score_documents(docs_df, train_language_model(empty_df)).collect())
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert score_documents(empty_df, train_language_model(docs_df)).collect() == []
