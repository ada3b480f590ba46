"""Scoring texts with a model from `lm_training`.

The model grows with its corpus, so lookups are shuffled to the shards instead of broadcasting the
model. The distinct n-grams of each chunk of texts are routed to their shards, and each task
memory-maps one shard at a time to look them up. The results are then regrouped by chunk, mapped
back to token positions and interpolated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from stockwarden.llm.array_files import Arrays, mmap_arrays, write_arrays
from stockwarden.llm.batches import (
    lengths_to_offsets,
    pack_bytes,
    split_batches_by_bytes,
    iter_groups,
    unpack_bytes,
    split_batches_by_weight,
    align_batches_to_groups,
)
from stockwarden.llm.documents import get_shuffle_partitions, texts, words
from stockwarden.llm.lm_training import (
    CHUNK_BYTES,
    LanguageModel,
    block_schema,
    partition_by_shard,
    open_shard,
)
from stockwarden.llm.ngram_blocks import (
    Chunk,
    ShardRouter,
    pack_integers,
    unpack_integers,
)
from stockwarden.llm.ngram_trie import PROBABILITIES
from stockwarden.sources.files import qualify_path
from stockwarden.sources.scratch import materialize, temporary_folder

_LOOKUP_BATCH_SIZE = 200_000

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row's full text.

    Both scores are log10 probabilities: `base_score` uses only exact unigram counts, while `score`
    uses the full model. Null and empty texts consist of just the end token. Ids are passed through,
    so null and duplicate ids need no special handling. A model with an empty vocabulary scores 0,
    since every token maps to the unknown token. Empty input gives an empty result.
    """
    spark = docs.sparkSession
    if not model.tokens:
        n_tokens = (size(words(col("text"))) + 1).cast("long").alias("n_tokens")
        counts_df = texts(docs).select("doc_id", n_tokens)
        return counts_df.selectExpr(
            "*", "0L AS n_known", "0D AS base_score", "0D AS score"
        )
    with temporary_folder(spark, "chunk-layouts") as temp_folder:
        layout_folder = qualify_path(spark, temp_folder)
        return materialize(
            _score_chunks(
                _lookup_ngrams(docs, model, layout_folder), model, layout_folder
            )
        )


def _lookup_ngrams(
    docs: DataFrame, model: LanguageModel, layout_folder: str
) -> DataFrame:
    """Look up n-gram blocks in their shards. Chunk layouts go to files to bypass both shuffles."""
    routing = docs.sparkSession.sparkContext.broadcast(
        (model.splitters, model.frequent_words)
    )
    order, folder = model.order, model.folder
    code_columns = [
        f"{name}{depth}" for depth in range(1, order) for name in ("backoff", "own")
    ]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        router = ShardRouter(*routing.value)
        first_id = TaskContext.get().partitionId() << 32
        for chunk_id, batch in enumerate(
            split_batches_by_bytes(batches, "text", CHUNK_BYTES), start=first_id
        ):
            chunk = Chunk.of(batch["text"], order)
            write_arrays(
                f"{layout_folder}/{chunk_id}",
                _build_chunk_layout(chunk, batch["doc_id"]),
            )
            blocks = router.blocks(chunk)
            yield pa.record_batch(
                blocks | {"chunk": np.full(len(blocks["shard"]), chunk_id)}
            )

    def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        router = ShardRouter(*routing.value)
        for shard, shard_batches in iter_groups(batches, "shard"):
            trie = open_shard(folder, shard)
            for blocks in split_batches_by_weight(
                shard_batches, "size", _LOOKUP_BATCH_SIZE
            ):
                sizes = blocks["size"].to_numpy()
                counts, codes = trie.look_up(router.grams(blocks))
                keys = {"chunk": blocks["chunk"], "shard": blocks["shard"]}
                packed = {name: pack_bytes(codes[name], sizes) for name in code_columns}
                yield pa.record_batch(
                    keys | {"counts": pack_integers(counts, sizes)} | packed
                )

    # Sort so that a retried task produces the same chunks regardless of input row order.
    sorted_df = texts(docs).sortWithinPartitions("doc_id", "text")
    requests_df = partition_by_shard(
        sorted_df.mapInArrow(build_requests, block_schema(order, "chunk long"))
    )
    schema = f"chunk long, shard long, counts binary, {' binary, '.join(code_columns)} binary"
    return requests_df.mapInArrow(query_shards, schema)


def _build_chunk_layout(chunk: Chunk, doc_ids: pa.Array) -> Arrays:
    return {
        "ids": doc_ids.fill_null(0).to_numpy(),
        "unnamed": doc_ids.is_null().cast(pa.uint8()).to_numpy(),
        "lengths": chunk.lengths,
        "grams": unpack_bytes(
            pack_integers(chunk.layout, np.array([len(chunk.layout)]))
        ),
    }


def _score_chunks(
    lookup_results_df: DataFrame, model: LanguageModel, layout_folder: str
) -> DataFrame:
    order = model.order
    unigram_denominator = model.tokens + model.distinct_tokens + 1

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk_slices in align_batches_to_groups(batches, "chunk"):
            for chunk_slice in chunk_slices:
                layout = mmap_arrays(
                    f"{layout_folder}/{batch['chunk'][chunk_slice.start]}"
                )
                yield _interpolate_scores(
                    batch[chunk_slice], layout, order, unigram_denominator
                )

    partitioned_df = lookup_results_df.repartition(
        get_shuffle_partitions(lookup_results_df.sparkSession), "chunk"
    )
    return partitioned_df.sortWithinPartitions("chunk", "shard").mapInArrow(
        score_partition, _SCORES_SCHEMA
    )


def _interpolate_scores(
    lookup_results: pa.RecordBatch, layout: Arrays, order: int, unigram_denominator: int
) -> pa.RecordBatch:
    """Score a chunk. A token's k-word context comes from the n-gram k positions before it."""
    ngram_indices = unpack_integers(pa.array([layout["grams"].tobytes()]))
    lengths = layout["lengths"]
    starts = lengths_to_offsets(lengths)[:-1]
    positions = np.arange(len(ngram_indices)) - np.repeat(starts, lengths)

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.where(positions > 0, values, 0), starts)

    def decode_shifted(name: str, depth: int) -> np.ndarray:
        return PROBABILITIES[
            np.roll(
                unpack_bytes(lookup_results[f"{name}{depth}"])[ngram_indices], depth
            )
        ]

    counts = unpack_integers(lookup_results["counts"])[ngram_indices]
    probability = unigram_probability = (counts + 1) / unigram_denominator
    for depth in range(1, order):
        interpolated = (
            decode_shifted("own", depth)
            + decode_shifted("backoff", depth) * probability
        )
        probability = np.where(
            positions >= depth, np.minimum(interpolated, 1), probability
        )
    return pa.record_batch(
        {
            "doc_id": pa.array(layout["ids"], mask=layout["unnamed"].astype(bool)),
            "n_tokens": lengths - 1,
            "n_known": sum_per_document(np.sign(counts)),
            "base_score": sum_per_document(np.log10(unigram_probability)),
            "score": sum_per_document(np.log10(probability)),
        }
    )
