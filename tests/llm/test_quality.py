"""Tests for text statistics (against brute force) and both quality models (on held-out labels)."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockwarden.llm import queries
from stockwarden.llm.quality_classifier import FEATURES, fit_discriminant, score_quality
from stockwarden.llm.quality_rules import (
    drop_rejected,
    judge_documents,
    learn_decision_list,
)
from stockwarden.llm.statistics import compute_text_statistics, with_labels
from tests.helpers import values
from tests.llm import corpora

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    words = corpora.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpora.split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "A\t", "<#>", "\n", "a\n", "\r\n"]
    random_texts = ["".join(rng.choices(fragments, k=length)) for length in range(150)]
    texts = [
        *random_texts,
        "x " * 5,
        "x " * 6,
        *(text for _, text in corpora.edge_case_documents()),
    ]
    stats_df = compute_text_statistics(
        corpora.create_documents_df(spark, list(enumerate(texts)))
    )
    expected = [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert values(stats_df, "doc_id", *COUNT_COLUMNS) == expected
    assert "Exchange" not in corpora.get_executed_plan(stats_df)


def test_decision_list_recovers_true_rules_despite_label_noise(spark):
    rng = np.random.default_rng(2)
    x, y, z, noise = rng.random((4, 4000))
    is_bad = (x >= 0.6) & (y < 0.5) | (z >= 0.9)
    table = pa.table(
        {"x": x, "y": y, "z": z, "good": is_bad == (noise < 0.02), "bad": is_bad}
    )
    model = learn_decision_list(spark.createDataFrame(table[:3000]), ["x", "y", "z"])
    held_out_df = spark.createDataFrame(table[3000:]).withColumn(
        "rule", model.rejecting_rule()
    )
    assert held_out_df.filter("bad != (rule IS NOT NULL)").count() < 60
    assert {
        frozenset(condition[0] for condition in rule) for rule in model.rules[:2]
    } == {
        frozenset("xy"),
        frozenset("z"),
    }


def test_rules_reject_low_quality_and_keep_clean_documents(spark, sample_feeds):
    labels = corpora.read_column_by_doc_id(sample_feeds, "labels", "quality")
    train_labels = [
        (doc_id, quality) for doc_id, quality in labels.items() if doc_id % 2
    ]
    docs = queries.read_table(spark, sample_feeds, "documents")
    result_df = judge_documents(docs, corpora.create_labels_df(spark, train_labels))
    held_out_rows = result_df.filter("doc_id % 2 = 0 AND NOT base_failed").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in held_out_rows if row.doc_id in labels
    )
    assert confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= 9 * confusion_matrix[0, True] + 5


def test_base_rule_boundary_values(spark):
    phrase = "a b c d e "
    rows = [(1, corpora.generate_text(1, 9)), (2, corpora.generate_text(2, 10))]
    rows += [(3, phrase + corpora.generate_text(3, 39) + " " + phrase)]
    rows += [(4, phrase + corpora.generate_text(4, 40) + " " + phrase)]
    result_df = judge_documents(
        corpora.create_documents_df(spark, rows), corpora.create_labels_df(spark, [])
    )
    assert values(result_df.filter("kept"), "doc_id") == [2, 4]


def test_edge_case_rows_and_labels_fall_back_to_base_rule(spark):
    docs = corpora.create_documents_df(spark, corpora.edge_case_documents())
    labels_df = corpora.create_labels_df(
        spark, [(None, 0), (4, None), (6, 0), (6, 1), (7, 1), (7, 1)]
    )
    assert values(with_labels(compute_text_statistics(docs), labels_df), "doc_id") == [
        7,
        7,
    ]
    accepted_df = drop_rejected(docs, labels_df)
    assert values(accepted_df, "doc_id") == [None, -8, 4, 6, 6, 7, 7]
    corpora.assert_extra_columns_preserved(accepted_df)


def test_classifier_accuracy_on_held_out_labels(spark, sample_feeds):
    labels = corpora.read_column_by_doc_id(sample_feeds, "labels", "quality")
    scored_rows = queries.quality_scores(spark, sample_feeds).collect()
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert len(scored_rows) == len(corpora.read_column_by_doc_id(sample_feeds))
    assert (
        sum(row.predicted == labels[row.doc_id] for row in held_out_rows)
        >= 0.97 * len(held_out_rows)
        > 50
    )


def test_scores_match_gaussian_discriminant_posterior(spark):
    rows = [
        (doc_id, corpora.generate_text(doc_id, 20 + doc_id * 7 % 90, 30 + doc_id))
        for doc_id in range(80)
    ]
    labels_df = corpora.create_labels_df(
        spark, [(doc_id, int(doc_id % 5 > 1 or doc_id > 60)) for doc_id in range(80)]
    )
    labelled_df = with_labels(
        compute_text_statistics(corpora.create_documents_df(spark, rows)), labels_df
    )
    scored_df = fit_discriminant(labelled_df, pooling=0.5, shrinkage=0.2).score(
        labelled_df
    )
    table = np.array(scored_df.selectExpr("score", "good", *FEATURES).collect(), float)
    features, is_good = table[:, 2:], table[:, 1] == 1

    covariances = [
        np.cov(features[class_mask].T, bias=True) for class_mask in (is_good, ~is_good)
    ]
    pooled_cov = is_good.mean() * covariances[0] + (~is_good).mean() * covariances[1]
    weighted_densities = []
    for class_mask, class_cov in zip((is_good, ~is_good), covariances, strict=True):
        covariance = 0.4 * (class_cov + pooled_cov) + 0.2 * np.diag(
            np.maximum(features.var(axis=0), 1e-4)
        )
        centred = features - features[class_mask].mean(axis=0)
        mahalanobis_sq = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        density = np.exp(-mahalanobis_sq / 2) / math.sqrt(np.linalg.det(covariance))
        weighted_densities.append((class_mask.sum() + 1) * density)
    assert table[:, 0] == pytest.approx(weighted_densities[0] / sum(weighted_densities))
    assert 0.05 < table[:, 0].std()


@pytest.mark.parametrize("labels", [[], [(4, 1)], [(4, 1), (6, 0)]])
def test_edge_case_rows_get_valid_probabilities_with_few_or_no_labels(spark, labels):
    docs = corpora.create_documents_df(spark, corpora.edge_case_documents())
    scores = values(
        score_quality(docs, corpora.create_labels_df(spark, labels)), "score"
    )
    assert len(scores) == len(corpora.edge_case_documents())
    assert all(0 <= score <= 1 for score in scores)
    assert len(labels) == 2 or scores[0] == pytest.approx(
        (len(labels) + 1) / (len(labels) + 2)
    )


@pytest.mark.parametrize("operator", [judge_documents, score_quality])
def test_empty_input_returns_no_rows(spark, operator):
    assert (
        operator(
            corpora.create_documents_df(spark, []), corpora.create_labels_df(spark, [])
        ).collect()
        == []
    )
