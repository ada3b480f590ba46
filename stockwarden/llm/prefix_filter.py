"""Exact prefix filter to split large groups of overlapping texts that are not all near-duplicates.

Each text's shingles are sorted by ascending frequency (Xiao et al., 2008). The overlap of two texts
is bounded by the number of shingles either has from their rarest common shingle onwards. A shingle
can therefore be the first match of a similar pair only if it is in the prefix of both, while a
passage shared by the whole group sorts last. The cost is linear in the number of shingles.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number, struct

from stockwarden.llm.batches import split_batches_by_bytes
from stockwarden.llm.components import connected_components
from stockwarden.llm.set_sketch import build_shingle_sets
from stockwarden.operators.skew import skew_aware_join
from stockwarden.sources.scratch import materialize

_BATCH_BYTES = 2**19


def regroup_by_prefix(
    members: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Reassign `group` without separating any pair whose Jaccard similarity reaches `threshold`.

    `members` has one row per `node`, with its text as `payload`, and should be materialized.
    Members that cannot match any other are dropped, as are texts without words. Empty input returns
    no rows.
    """
    prefixes = materialize(
        _select_prefix_shingles(_explode_shingles(members, shingle_words), threshold)
    )
    size_bounds = prefixes.groupBy("shingle").agg(
        F.min("size").alias("least_size"),
        F.max("room").alias("most_room"),
        F.max(struct("room", "node"))["node"].alias("other"),
    )
    candidate_shingles = materialize(size_bounds.filter("least_size <= most_room"))
    matches = skew_aware_join(prefixes, candidate_shingles, ["shingle"], "inner")
    edges = matches.filter("least_size <= room AND size <= most_room").select(
        "node", "other"
    )
    groups = connected_components(materialize(edges.distinct()))
    return members.drop("group").join(groups.withColumnRenamed("root", "group"), "node")


def _explode_shingles(members: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per `node` and `shingle`, with the `size` of the node's shingle set."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "payload", _BATCH_BYTES):
            shingle_sets = build_shingle_sets(batch["payload"], shingle_words)
            sizes = np.fromiter(map(len, shingle_sets), np.int64, len(shingle_sets))
            yield pa.record_batch(
                {
                    "node": np.repeat(batch["node"].to_numpy(), sizes),
                    "size": np.repeat(sizes, sizes),
                    "shingle": np.concatenate(shingle_sets).view(np.int64),
                }
            )

    return members.select("node", "payload").mapInArrow(
        explode_batches, "node long, size long, shingle long"
    )


def _select_prefix_shingles(shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Select the shared shingles that could start an overlap large enough to reach `threshold`.

    `room` is the maximum size of the other set for which that overlap is still sufficient.
    """
    numerator, denominator = threshold.as_integer_ratio()
    doc_frequencies = materialize(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    most_frequent_first = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    shared_shingles = skew_aware_join(shingles, doc_frequencies, ["shingle"], "inner")
    ranked = shared_shingles.withColumn(
        "overlap", row_number().over(most_frequent_first)
    )
    return ranked.filter(f"overlap * {denominator}L >= size * {numerator}").selectExpr(
        "node",
        "size",
        "shingle",
        f"overlap * {numerator + denominator}L div {numerator} - size AS room",
    )
