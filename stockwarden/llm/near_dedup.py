"""Near-duplicate removal using SetSketch LSH, a likelihood filter and exact Jaccard verification.

1. Sketch each text, and collapse texts with identical shingle sets into one node.
2. Bucket together nodes that match on a whole band of registers.
3. Form candidate groups from nodes in a bucket whose similarity could reach the threshold.
4. Only then fetch the texts, once each, and compare them exactly within each candidate group.

When thousands of texts share a bucket without being near-duplicates, for example because they quote
the same long passage, the bucket becomes a candidate group unfiltered and is then split by an exact
prefix filter.

With the default 40 bands of 4 registers, the false negative rate is below one in a million at a
similarity of exactly 0.75, and far lower above it. The last step removes all false positives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    xxhash64,
)

from stockwarden.llm.batches import lengths_to_offsets, split_batches_by_bytes
from stockwarden.llm.components import connected_components
from stockwarden.llm.documents import (
    document_key,
    join_document_results,
    select_documents_by_key,
    texts,
    text_or_empty,
)
from stockwarden.llm.linking import (
    CELL_ROWS,
    LARGE_GROUP_CELLS,
    Comparer,
    find_spanning_edges,
)
from stockwarden.llm.prefix_filter import regroup_by_prefix
from stockwarden.llm.set_sketch import REGISTER_DTYPE, SetSketch, build_shingle_sets
from stockwarden.operators.duplicates import flag_repeated
from stockwarden.operators.skew import skew_aware_join
from stockwarden.sources.scratch import materialize

# A pair remains a candidate unless the log-likelihood of the threshold, given its sketches, is this
# far below that of the best estimate. This corresponds to over five standard deviations.
_LIKELIHOOD_SLACK = 16.0

_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    `cell_rows` and `crowd_cells` only control how the work is partitioned; see `linking`.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 40
    band_registers: int = 4
    cell_rows: int = CELL_ROWS
    crowd_cells: int = LARGE_GROUP_CELLS

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    @property
    def least_similarity(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator()

    @property
    def sketch(self) -> SetSketch:
        """A sketch with exactly the number of registers the bands need."""
        return SetSketch(self.bands * self.band_registers)

    @property
    def record(self) -> np.dtype:
        """The structured dtype that stores a sketch and the exact size of its set."""
        return np.dtype(
            [("registers", REGISTER_DTYPE, self.sketch.registers), ("size", "<i8")]
        )

    def by_sketch(self, records: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that flags candidate near-duplicate pairs from their sketches."""
        decoded = np.frombuffer(b"".join(records.to_pylist()), self.record)
        sketch = self.sketch
        registers = decoded["registers"]
        sizes = decoded["size"]
        threshold = self.least_similarity

        def is_candidate(row: int, other_rows: np.ndarray) -> np.ndarray:
            pair = registers[row], sizes[row], registers[other_rows], sizes[other_rows]
            return sketch.could_reach(*pair, threshold, _LIKELIHOOD_SLACK)

        return is_candidate

    def by_text(self, column: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that checks exact Jaccard similarity using integer arithmetic."""
        shingle_sets = build_shingle_sets(column, self.shingle_words)
        sizes = np.fromiter(map(len, shingle_sets), np.int64, len(shingle_sets))
        offsets = lengths_to_offsets(sizes)
        shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        threshold = self.least_similarity

        def is_near_duplicate(row: int, other_rows: np.ndarray) -> np.ndarray:
            in_row = np.zeros(len(shingles), bool)
            in_row[shingle_ids[offsets[row] : offsets[row + 1]]] = True
            intersection = np.add.reduceat(
                in_row[shingle_ids], offsets[:-1], dtype=np.int64
            )[other_rows]
            union = sizes[row] + sizes[other_rows] - intersection
            return intersection * threshold.denominator >= union * threshold.numerator

        return is_near_duplicate


def find_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity of their word shingles.

    Returns one row per input row: `key`, `doc_id`, `n_shingles`, `component_id` (the smallest id in
    the component) and `kept` (true for exactly one row per component). ASCII letters are lowercased
    before comparison. Null, empty and blank texts have no shingles and never match. Matching uses
    only the text, regardless of id; repeated rows are treated like any other duplicate, and null
    ids sort last. Empty input returns no rows.
    """
    sketched = materialize(_sketch_documents(docs, config))
    by_digest = sketched.filter("n_shingles > 0").groupBy("digest")
    distinct_sets = by_digest.agg(
        F.min("rank").alias("best"), first("sketch").alias("sketch")
    )
    nodes = materialize(distinct_sets.withColumn("node", col("best.place")))

    bucketed_nodes = materialize(
        nodes.join(_find_shared_buckets(nodes, config), "node")
    )
    bucket_members = bucketed_nodes.selectExpr(
        "explode(buckets) AS group", "*", "sketch AS payload"
    )
    candidate_groups = _build_candidate_groups(bucket_members, config)

    candidate_nodes = bucketed_nodes.join(candidate_groups, "node").withColumn(
        "key", col("best.key")
    )
    candidate_texts = join_document_results(texts(docs), candidate_nodes, "inner")
    candidates = candidate_texts.selectExpr(
        "root AS group", "node", "centrality", "row.text AS payload"
    )
    components = _verify_candidates(materialize(candidates), config)

    clustered = materialize(
        bucketed_nodes.join(components, "node").select("digest", "best", "root")
    )
    representatives = clustered.groupBy("root").agg(F.min("best").alias("keeper"))
    assignments = nodes.join(
        skew_aware_join(clustered.drop("best"), representatives, ["root"]),
        "digest",
        "left",
    )
    representatives = assignments.select(
        "digest", coalesce("keeper", "best").alias("keeper")
    )
    representative = coalesce("keeper", "rank")
    return skew_aware_join(sketched.drop("sketch"), representatives, ["digest"]).select(
        "rank.key",
        "rank.key.doc_id",
        "n_shingles",
        representative["key"]["doc_id"].alias("component_id"),
        (representative["place"] == col("rank.place")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep the row that `find_near_duplicates` selects from each component, with all columns.

    Rows without words are retained unless both their id and text duplicate another row.
    """
    return select_documents_by_key(
        docs, find_near_duplicates(docs, config).filter("kept")
    )


def _sketch_documents(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Compute each row's `sketch`, shingle set `digest` and `rank` (the lowest rank is kept)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], config.shingle_words)
            records = np.empty(len(shingle_sets), config.record)
            records["registers"], records["size"] = config.sketch.of(
                shingle_sets
            ), list(map(len, shingle_sets))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": records["size"].copy(),
                    "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                    "sketch": [record.tobytes() for record in records],
                }
            )

    keyed = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    schema = f"key {dict(keyed.dtypes)['key']}, n_shingles long, digest binary, sketch binary"
    rank_expr = "struct(key.doc_id IS NULL AS unnamed, key, monotonically_increasing_id() AS place)"
    return (
        keyed.mapInArrow(sketch_batches, schema)
        .withColumn("rank", expr(rank_expr))
        .drop("key")
    )


def _find_shared_buckets(nodes: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return the `buckets` each node shares with others, and their total size as `centrality`.

    Near-duplicates collide in many bands, so buckets with identical members are deduplicated.
    """
    band_bytes = config.band_registers * REGISTER_DTYPE.itemsize
    band_hashes = (
        f"xxhash64({band}, substring(sketch, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(config.bands)
    )
    banded = nodes.selectExpr(
        "node", f"explode(array({', '.join(band_hashes)})) AS bucket"
    )
    collisions = materialize(
        flag_repeated(banded, ["bucket"], "shared").filter("shared").drop("shared")
    )
    bucket_stats = collisions.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("node").alias("first"),
        bit_xor(xxhash64("node")).alias("fingerprint"),
    )
    distinct_buckets = bucket_stats.groupBy("size", "first", "fingerprint").agg(
        F.min("bucket").alias("bucket"), F.sum("size").alias("crowd")
    )
    memberships = skew_aware_join(
        collisions, distinct_buckets.select("bucket", "crowd"), ["bucket"], "inner"
    )
    return memberships.groupBy("node").agg(
        collect_list("bucket").alias("buckets"), F.sum("crowd").alias("centrality")
    )


def _build_candidate_groups(
    bucket_members: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Group bucket members that could be near-duplicates. Oversized buckets are not filtered."""

    def link_to_anchor(large_groups: DataFrame) -> DataFrame:
        return large_groups.selectExpr("node", "anchor AS other")

    return connected_components(
        _find_similarity_edges(bucket_members, config.by_sketch, config, link_to_anchor)
    )


def _verify_candidates(candidates: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Cluster candidates by exact similarity, first splitting oversized groups by prefix filter."""

    def link_by_prefix(large_groups: DataFrame) -> DataFrame:
        regrouped = regroup_by_prefix(
            large_groups, config.shingle_words, config.least_similarity
        )
        return _find_similarity_edges(materialize(regrouped), config.by_text, config)

    return connected_components(
        _find_similarity_edges(candidates, config.by_text, config, link_by_prefix)
    )


def _find_similarity_edges(
    members: DataFrame,
    comparer: Comparer,
    config: NearDedupConfig,
    link_large_groups: Callable | None = None,
) -> DataFrame:
    projected = members.select("group", "node", "centrality", "payload")
    return find_spanning_edges(
        projected, comparer, config.cell_rows, link_large_groups, config.crowd_cells
    )
