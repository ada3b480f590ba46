"""Spanning edges between the similar members of each group, without enumerating all pairs.

A group that fits in one cell (a size-bounded partition) is processed by a single task, which skips
pairs that are already connected. A larger group is hash-partitioned into several cells, and its
most central member, the anchor, is replicated to each. Members connected to the anchor within their
cell all belong to one component, so large sets of near-duplicates take linear work. Only the
remaining unanchored members are then compared against every cell, in tiles of bounded size, so no
connection is missed. Tiling costs O(unanchored members * group size), so groups with many
unanchored members can be delegated to a cheaper strategy supplied by the caller.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, octet_length, struct, when

from stockwarden.llm.batches import align_batches_to_groups
from stockwarden.llm.documents import get_shuffle_partitions
from stockwarden.operators.skew import skew_aware_join
from stockwarden.sources.scratch import materialize

CELL_ROWS = 100
CELL_BYTES = 4 * 2**20
LARGE_GROUP_CELLS = 16

# Takes a tile's payloads and returns a function that flags the candidates similar to a query row.
Comparer = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def find_spanning_edges(
    members_df: DataFrame,
    comparer: Comparer,
    cell_rows: int = CELL_ROWS,
    link_large_groups: Callable[[DataFrame], DataFrame] | None = None,
    large_group_cells: int = LARGE_GROUP_CELLS,
) -> DataFrame:
    """Return (`node`, `other`) edges that span the components of each group's similarity graph.

    `members_df` has long columns `group`, `node` and `centrality`, and a string or binary
    `payload`. It is read more than once, so it should be materialized. `link_large_groups` handles
    groups whose unanchored members fill more than `large_group_cells` cells: it receives all their
    members, with the `anchor` column, and returns their edges. If it is omitted, those groups are
    tiled like the others.
    """
    cell_fraction = greatest(lit(1 / cell_rows), octet_length("payload") / CELL_BYTES)
    weighted_df = members_df.withColumn("weight", ceil(cell_fraction * CELL_BYTES))
    cells_needed = ceil(F.sum("weight") / CELL_BYTES)
    sizes_df = weighted_df.groupBy("group").agg(
        cells_needed.alias("cells"),
        F.max(struct("centrality", "node"))["node"].alias("anchor"),
    )
    tiled_df = skew_aware_join(
        weighted_df, materialize(sizes_df.filter("cells > 1")), ["group"]
    ).selectExpr(
        "*",
        "node AS other",
        "true AS asks",
        """explode(if(node = anchor, sequence(0L, cells - 1),
            array(pmod(xxhash64(node), coalesce(cells, 1))))) AS tile""",
    )
    payload_if_split = when(col("cells").isNotNull(), col("payload"))
    components_df = materialize(
        _connect_within_tiles(tiled_df, comparer).withColumn(
            "payload", payload_if_split
        )
    )

    split_df = components_df.filter("cells > 1 AND NOT (node = anchor AND tile > 0)")
    unanchored_sizes_df = (
        split_df.filter("NOT anchored")
        .groupBy("group")
        .agg(cells_needed.alias("stray_cells"))
    )
    unanchored_sizes_df = materialize(unanchored_sizes_df)
    edges_df = components_df.select("node", "other")
    if unanchored_sizes_df.isEmpty():
        return edges_df

    def link_in_tiles(unresolved_df: DataFrame) -> DataFrame:
        return _connect_within_tiles(_build_tiles(unresolved_df), comparer).select(
            "node", "other"
        )

    is_large = col("stray_cells") > large_group_cells
    for condition, link_fn in (
        (~is_large, link_in_tiles),
        (is_large, link_large_groups or link_in_tiles),
    ):
        if not (groups_df := unanchored_sizes_df.filter(condition)).isEmpty():
            unresolved_df = skew_aware_join(split_df, groups_df, ["group"], "inner")
            edges_df = edges_df.unionByName(materialize(link_fn(unresolved_df)))
    return edges_df


def _build_tiles(members_df: DataFrame) -> DataFrame:
    """Pair each cell of unanchored members (queries) with each cell of the group (candidates)."""
    candidate_tiles = """transform(sequence(0L, stray_cells - 1),
        row -> struct(row * cells + pmod(xxhash64(node), cells) AS tile, false AS asks))"""
    query_tiles = """if(anchored, array(), transform(sequence(0L, cells - 1),
        cell -> struct(pmod(xxhash64(node), stray_cells) * cells + cell AS tile, true AS asks)))"""
    return members_df.selectExpr(
        "group",
        "node",
        "anchor",
        "payload",
        "if(anchored, anchor, other) AS other",
        f"inline(concat({candidate_tiles}, {query_tiles}))",
    )


def _connect_within_tiles(df: DataFrame, comparer: Comparer) -> DataFrame:
    """Within each tile, set `other` to the smallest label in the row's connected component.

    Also adds `anchored`, which is true for rows connected to the group's `anchor`.
    """

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tiles in align_batches_to_groups(batches, "group", "tile"):
            labels = batch["other"].to_numpy().copy()
            payloads = batch["payload"]
            is_query = batch["asks"].to_numpy(zero_copy_only=False)
            anchored = batch["anchored"].to_numpy(zero_copy_only=False, writable=True)
            for tile in tiles:
                _merge_labels(labels[tile], is_query[tile], comparer(payloads[tile]))
                if anchored[tile].any():
                    anchored[tile] = (
                        labels[tile] == labels[tile][anchored[tile].argmax()]
                    )
            passthrough = batch.drop_columns(["other", "anchored"])
            yield passthrough.append_column("other", labels).append_column(
                "anchored", anchored
            )

    flagged_df = df.selectExpr(
        *df.drop("other").columns, "other", "node <=> anchor AS anchored"
    )
    partitioned_df = flagged_df.repartition(
        get_shuffle_partitions(df.sparkSession), "group", "tile"
    )
    return partitioned_df.sortWithinPartitions("group", "tile").mapInArrow(
        label_components, flagged_df.schema
    )


def _merge_labels(
    labels: np.ndarray, is_query: np.ndarray, is_similar: Callable
) -> None:
    unvisited = np.ones(len(labels), bool)
    for row in np.flatnonzero(is_query).tolist():
        unvisited[row] = False
        candidates = np.flatnonzero(unvisited & (labels != labels[row]))
        if len(candidates) and len(matches := candidates[is_similar(row, candidates)]):
            labels_to_merge = np.append(labels[matches], labels[row])
            labels[(labels[:, None] == labels_to_merge).any(axis=1)] = (
                labels_to_merge.min()
            )
