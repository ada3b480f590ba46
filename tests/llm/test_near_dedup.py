"""Tests for near-duplicate detection and its building blocks, using brute-force references."""

import random
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stockwarden.llm import queries
from stockwarden.llm.components import connected_components
from stockwarden.llm.linking import find_spanning_edges
from stockwarden.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from stockwarden.llm.prefix_filter import regroup_by_prefix
from stockwarden.llm.set_sketch import SetSketch
from tests.helpers import values
from tests.llm import corpora


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = corpora.split_words(corpora.ascii_lower(text))
        shingles[doc_id] = {
            " ".join(words[k : k + 5]) for k in range(max(len(words) - 4, bool(words)))
        }

    def is_near_duplicate(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 4 * overlap >= 3 * (len(left) + len(right) - overlap)

    edges = (
        pair
        for pair in combinations(shingles, 2)
        if is_near_duplicate(*map(shingles.get, pair))
    )
    roots = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in sorted(shingles)
    ]


def perturb_text(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_near_dedup_query_matches_brute_force(spark, sample_feeds):
    actual = sorted(map(tuple, queries.near_dedup(spark, sample_feeds).collect()))
    assert actual == brute_force_near_dedup(corpora.read_column_by_doc_id(sample_feeds))


@pytest.mark.parametrize("crowd_cells", [1000, 0], ids=["tiled", "prefix-filtered"])
def test_large_clusters_chains_and_borderline_pairs_match_brute_force(
    large_scale_spark, crowd_cells
):
    base_text = corpora.generate_text(1, 100)
    passage = corpora.generate_text(2, 80)
    chain_words = corpora.generate_text(3, 400).split()
    borderline_words = corpora.generate_text(4, 104).split()
    texts = [
        *(perturb_text(base_text, 1 + seed % 4, seed) for seed in range(150)),
        *(
            f"{passage} {corpora.generate_text(seed, 10 + seed % 9)}"
            for seed in range(100, 160)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(" ".join(borderline_words[:length]) for length in (104, 79, 60)),
        *["Two  words", "two\nWORDS ", "two words more", "É", "é", "", "", None],
    ]
    random.Random(0).shuffle(texts)
    docs = corpora.create_documents_df(large_scale_spark, list(enumerate(texts)))
    result_df = find_near_duplicates(
        docs, NearDedupConfig(cell_rows=12, crowd_cells=crowd_cells)
    ).drop("key")
    assert sorted(map(tuple, result_df.collect())) == brute_force_near_dedup(
        dict(enumerate(texts))
    )


def test_copies_with_middle_quarter_removed_match_brute_force(spark):
    texts = []
    for seed in range(66):
        words = corpora.generate_text(seed, 1004).split()
        remaining_shingles = 750 + seed % 11
        texts += [
            " ".join(words),
            " ".join(words[:400] + words[1400 - remaining_shingles :]),
        ]
    actual = (
        find_near_duplicates(corpora.create_documents_df(spark, list(enumerate(texts))))
        .drop("key")
        .collect()
    )
    expected = brute_force_near_dedup(dict(enumerate(texts)))
    assert (
        sum(not row.kept for row in actual)
        == sum(not is_kept for *_, is_kept in expected)
        >= 24
    )
    assert sorted(map(tuple, actual)) == expected


def compute_duplicate_groups(
    spark, texts: list[str], shingle_size: int, threshold: Fraction
) -> dict[int, int]:
    table = pa.table({"node": range(len(texts)), "payload": texts})
    groups_df = regroup_by_prefix(spark.createDataFrame(table), shingle_size, threshold)
    return dict(groups_df.select("node", "group").collect())


def test_prefix_filter_does_not_group_texts_by_shared_passage_alone(spark):
    passage = corpora.generate_text(1, 80)
    texts_with_passage = [
        f"{passage} {corpora.generate_text(seed, 16 + seed % 30)}"
        for seed in range(10, 510)
    ]
    texts = [
        *texts_with_passage,
        perturb_text(texts_with_passage[3], 1, seed=0),
        "",
        " ",
    ]
    assert compute_duplicate_groups(spark, texts, 5, Fraction(3, 4)) == {3: 3, 500: 3}


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(1)])
def test_prefix_filter_has_no_false_negatives(spark, threshold):
    rng = random.Random(7)
    vocabularies = [
        [f"{vocab_id}-{word_id}" for word_id in range(8)] for vocab_id in range(300)
    ]
    sets = [
        set(rng.sample(words, rng.randint(3, 8)))
        for words in vocabularies
        for _ in range(2)
    ]
    groups = compute_duplicate_groups(
        spark, [" ".join(words) for words in sets], 1, threshold
    )
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    assert similar_pairs and all(groups[a] == groups[b] for a, b in similar_pairs)


@pytest.mark.parametrize("threshold", [0, 75])
def test_config_rejects_out_of_range_threshold(threshold):
    with pytest.raises(ValueError, match="above 0"):
        NearDedupConfig(threshold)


def test_spanning_edges_preserve_components_with_outlier_anchor(spark):
    def build_matcher(payloads: pa.Array):
        numbers = payloads.cast(pa.int64()).to_numpy()
        return lambda index, candidates: abs(numbers[candidates] - numbers[index]) <= 2

    numbers = [10**6, *random.Random(5).sample(range(200), 90)]
    nodes = range(len(numbers))
    members_df = spark.createDataFrame(
        pa.table({"node": nodes, "payload": list(map(str, numbers))})
    )
    members_df = members_df.selectExpr("*", "7L AS group", "-node AS centrality")
    edges = find_spanning_edges(members_df, build_matcher, cell_rows=10).collect()
    similar_pairs = [
        (a, b) for a, b in combinations(nodes, 2) if abs(numbers[a] - numbers[b]) <= 2
    ]
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, similar_pairs)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(6).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (9999, 9999),
    ]
    table = pa.table(list(map(list, zip(*edges, strict=True))), ["node", "other"])
    actual = dict(connected_components(spark.createDataFrame(table)).collect())
    assert actual == dict.fromkeys(path, 0) | dict.fromkeys(
        [*range(1000, 3000), 5000], 1000
    )


def test_sketches_are_mergeable_and_unbiased_with_binomial_variance():
    sketch, errors = SetSketch(1024), []
    for seed in range(60):
        hashes = np.random.default_rng(seed).integers(0, 2**64, 4000, np.uint64)
        sets = [
            hashes[:2000],
            hashes[:1500],
            hashes[1000:3000],
            hashes[2000:],
            hashes,
            hashes[:0],
        ]
        registers = sketch.of(sets)
        sizes = np.array(list(map(len, sets)))
        assert (sketch.merge(registers[[0, 3, 5]]) == registers[4]).all()
        estimates = sketch.similarity(registers[0], 2000, registers[:5], sizes[:5])
        errors.append(estimates - [1, 0.75, 1 / 3, 0, 0.5])
    assert np.abs(np.mean(errors, axis=0)).max() < 0.005
    assert np.std(errors, axis=0).max() < 1.2 * 0.5 / 1024**0.5


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    rows = corpora.edge_case_documents()
    docs = corpora.create_documents_df(
        spark, [*rows, (None, rows[3][1] + " more"), (30, corpora.generate_text(5))]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert values(deduplicated_df, "doc_id") == [
        None,
        -8,
        1,
        2,
        3,
        4,
        6,
        7,
        7,
        30,
        2**62,
    ]
    corpora.assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(corpora.create_documents_df(spark, [])).collect() == []
