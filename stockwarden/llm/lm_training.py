"""Train an n-gram language model on a full corpus and store it as a sharded Elias-Fano trie.

Each text is tokenised into words, with ASCII letters lowercased, plus an end-of-text token. Given
counts c, the number f(h) of distinct tokens following context h, the backoff context h' (h without
its first word), a discount d and a strength s,

    P(w | h) = (max(c(h w) - d, 0) + (d f(h) + s) P(w | h')) / (c(h) + s)

The base case is P(w) = (c(w) + 1) / (N + V + 1), where N is the token count, V is the vocabulary
size, and the extra 1 covers all out-of-vocabulary tokens.

The sorted n-grams are range-partitioned into shards, so a frequent word or phrase can span several.
Only a shard's boundary contexts can extend into another shard; Spark aggregates their counts before
the probabilities are written. A sample determines the range boundaries and which words are
dictionary-encoded for the shuffle, but neither choice affects the probabilities.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from stockwarden.llm.array_files import mmap_arrays, write_arrays
from stockwarden.llm.batches import (
    split_batches_by_bytes,
    iter_groups,
    split_batches_by_weight,
)
from stockwarden.llm.documents import get_shuffle_partitions, texts
from stockwarden.llm.ngram_blocks import (
    START,
    Chunk,
    ShardRouter,
    distinct_columns,
    pack_integers,
    unpack_integers,
    word_columns,
)
from stockwarden.llm.ngram_trie import TrieCounts, TrieShard, build_levels, smooth
from stockwarden.operators.ordered import with_row_number
from stockwarden.sources.files import child, qualify_path
from stockwarden.sources.scratch import materialize, new_folder, temporary_folder

# Bigram and trigram discounts. A singleton trigram is too little evidence for its own probability
# estimate, so all of its mass goes to the backoff context.
DISCOUNTS = (0.85, 1.0)
STRENGTH = 1.0
SHARD_SIZE = 1_000_000

CHUNK_BYTES = 3 * 2**20

# These limits cap the broadcast size. Beyond MAX_SHARDS, shards get larger; words beyond
# _MAX_SHORT_CODES are shuffled as hashes.
MAX_SHARDS = 2**22
_MAX_SHORT_CODES = 2**22

_SAMPLING_INTERVAL = 16
_SAMPLES_PER_SHARD = 100

_SHARD_STATS_SCHEMA = """shard long, texts long, counts array<binary>, followers array<binary>,
    seams array<struct<depth int, node long, context array<long>, count long, followers long>>"""


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata: shard location, n-gram routing data, token count N and vocabulary size V."""

    folder: str
    splitters: np.ndarray
    frequent_words: np.ndarray
    tokens: int
    distinct_tokens: int

    @property
    def order(self) -> int:
        """The number of words in the longest n-grams."""
        return self.splitters.shape[1]

    @classmethod
    def open(cls, spark: SparkSession, model_dir: str) -> "LanguageModel":
        """Load a model saved by `train_language_model`."""
        model_dir = qualify_path(spark, model_dir)
        metadata = mmap_arrays(child(model_dir, "model"))
        order, *totals = metadata["sizes"].tolist()
        return cls(
            model_dir,
            metadata["splitters"].reshape(-1, order),
            metadata["words"],
            *totals,
        )


def open_shard(model_dir: str, shard: int) -> TrieShard:
    """Memory-map a shard's levels and values files."""
    levels, values = (
        mmap_arrays(f"{model_dir}/{part}/{shard}") for part in ("levels", "values")
    )
    return TrieShard(levels | values)


def train_language_model(
    docs: DataFrame,
    model_dir: str | None = None,
    discounts: Sequence[float] = DISCOUNTS,
    strength: float = STRENGTH,
    shard_size: int = SHARD_SIZE,
) -> LanguageModel:
    """Count the n-grams in all rows and save the model to a new `model_dir` shared by executors.

    `discounts` has one value per n-gram order, starting with bigrams. Null and empty texts
    contribute only an end-of-text token, and duplicate rows are counted each time. Empty input
    produces a model with an empty vocabulary.
    """
    if not (
        discounts and all(0 < d < 1 for d in discounts[:-1]) and 0 < discounts[-1] <= 1
    ):
        raise ValueError(
            "Discounts must lie between 0 and 1, and only the last may be 1."
        )
    spark = docs.sparkSession
    order = len(discounts) + 1
    model_dir = qualify_path(spark, model_dir or new_folder(spark, "language-model"))
    corpus = texts(docs).select("text")
    sample = (
        texts(docs)
        .where(xxhash64("doc_id", "text") % _SAMPLING_INTERVAL == 0)
        .select("text")
    )
    boundaries = _compute_shard_boundaries(sample, order, shard_size)
    frequent_words = _find_frequent_words(sample)

    with temporary_folder(spark, "ngram-tallies") as temp_dir, _shuffle_cleanup(spark):
        lazy_stats = _build_shard_levels(
            corpus, model_dir, boundaries, frequent_words, discounts[-1]
        )
        shard_stats = materialize(lazy_stats, child(temp_dir, "shards"))
        _write_shard_values(shard_stats, model_dir, discounts, strength)
        root_counts = shard_stats.selectExpr(
            "seams[0].count - texts AS tokens", "seams[0].followers AS words"
        )
        num_tokens, num_words = root_counts.groupBy().sum().first()

    sizes = np.array([order, num_tokens or 0, num_words - 1 if num_words else 0])
    metadata = {
        "sizes": sizes,
        "splitters": boundaries.ravel(),
        "words": frequent_words,
    }
    write_arrays(child(model_dir, "model"), metadata)
    return LanguageModel.open(spark, model_dir)


def partition_by_shard(blocks: DataFrame) -> DataFrame:
    """Distribute shards evenly across partitions, keeping each shard's rows contiguous."""
    num_partitions = get_shuffle_partitions(blocks.sparkSession)
    return blocks.repartitionById(
        num_partitions, col("shard").cast("int")
    ).sortWithinPartitions("shard")


def block_schema(order: int, extra_columns: str) -> str:
    """Return the DDL schema of `ShardRouter.blocks` with `extra_columns` appended."""
    return f"shard long, size long, {' binary, '.join(word_columns(order))} binary, {extra_columns}"


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends, rather than on garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def _iter_chunks(batches: Iterable[pa.RecordBatch], order: int) -> Iterator[Chunk]:
    return (
        Chunk.of(batch["text"], order)
        for batch in split_batches_by_bytes(batches, "text", CHUNK_BYTES)
    )


def _compute_shard_boundaries(
    sample: DataFrame, order: int, shard_size: int
) -> np.ndarray:
    """Select evenly spaced n-grams from the sorted sample as boundaries, excluding the first."""
    stride = math.ceil(shard_size / _SAMPLING_INTERVAL / _SAMPLES_PER_SHARD)

    def sample_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, order):
            yield pa.record_batch(
                {"gram": chunk.words[chunk.grams.T[::stride]].tolist()}
            )

    candidates = sample.mapInArrow(sample_ngrams, "gram array<long>").distinct()
    ranked = with_row_number(candidates, ["gram"], "number")
    step = math.ceil(
        max(shard_size / _SAMPLING_INTERVAL / stride, ranked.count() / MAX_SHARDS)
    )
    boundaries = (
        ranked.where(f"number > 1 AND (number - 1) % {step} = 0")
        .toArrow()
        .sort_by("number")
    )
    return boundaries["gram"].combine_chunks().flatten().to_numpy().reshape(-1, order)


def _find_frequent_words(sample: DataFrame) -> np.ndarray:
    """Return words making up at least 1 / `_MAX_SHORT_CODES` of the sample, most frequent first."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, order=1):
            yield pa.record_batch({"word": chunk.words, "count": chunk.counts})

    by_word = sample.mapInArrow(count_words, "word long, count long").groupBy("word")
    counts = materialize(by_word.agg(F.sum("count").alias("count")))
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = counts.where(col("count") >= total / _MAX_SHORT_CODES).toArrow()
    return frequent.sort_by([("count", "descending"), ("word", "ascending")])[
        "word"
    ].to_numpy()


def _build_shard_levels(
    corpus: DataFrame,
    model_dir: str,
    boundaries: np.ndarray,
    frequent_words: np.ndarray,
    last_discount: float,
) -> DataFrame:
    """Shuffle n-gram counts by shard, write each shard's trie levels and return its statistics."""
    order = boundaries.shape[1]
    routing = corpus.sparkSession.sparkContext.broadcast((boundaries, frequent_words))
    schema = to_arrow_schema(DataType.fromDDL(_SHARD_STATS_SCHEMA))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        router = ShardRouter(*routing.value)
        for chunk in _iter_chunks(batches, order):
            blocks = router.blocks(chunk)
            yield pa.record_batch(
                blocks | {"counts": pack_integers(chunk.counts, blocks["size"])}
            )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        router = ShardRouter(*routing.value)
        for shard, parts in iter_groups(batches, "shard"):
            upper_bound = routing.value[0][shard : shard + 1].T
            ngrams, counts = _merge_ngram_counts(
                split_batches_by_weight(parts, "size", SHARD_SIZE), router, upper_bound
            )
            levels, trie_counts = build_levels(ngrams, counts, last_discount)
            write_arrays(f"{model_dir}/levels/{shard}", levels)
            for followers in trie_counts.followers:
                followers[-1] -= upper_bound.shape[1]
            row = {
                "shard": shard,
                "texts": counts[ngrams[0] == START].sum(),
                "counts": _pack_levels(trie_counts.counts),
                "followers": _pack_levels(trie_counts.followers),
                "seams": list(_iter_boundary_contexts(ngrams, trie_counts)),
            }
            yield pa.RecordBatch.from_pylist([row], schema)

    blocks = corpus.mapInArrow(count_ngrams, block_schema(order, "counts binary"))
    return partition_by_shard(blocks).mapInArrow(build_shards, _SHARD_STATS_SCHEMA)


def _merge_ngram_counts(
    parts: Iterable[pa.RecordBatch], router: ShardRouter, upper_bound: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial counts and return a shard's distinct n-grams with their totals.

    The next shard's first n-gram is included with a count of zero, because lookups of unseen
    n-grams that sort just before it need its contexts in this shard too.
    """
    ngrams = upper_bound
    counts = np.zeros(upper_bound.shape[1], np.int64)
    for blocks in parts:
        combined = np.hstack([ngrams, router.grams(blocks)])
        vocabularies, word_ids = zip(
            *(np.unique(row, return_inverse=True) for row in combined)
        )
        distinct, inverse = distinct_columns(
            np.stack(word_ids), max(map(len, vocabularies))
        )
        ngrams = np.stack(
            [words[row] for words, row in zip(vocabularies, distinct, strict=True)]
        )
        weights = np.concatenate([counts, unpack_integers(blocks["counts"])])
        counts = np.bincount(inverse, weights).astype(np.int64)
    return ngrams, counts


def _pack_levels(levels: list[np.ndarray]) -> list[bytes]:
    return pack_integers(
        np.concatenate(levels), np.array(list(map(len, levels)))
    ).to_pylist()


def _iter_boundary_contexts(
    ngrams: np.ndarray, trie_counts: TrieCounts
) -> Iterator[tuple]:
    """Yield the first and last context at each depth, root first, with shard-local counts."""
    for depth, followers in enumerate(trie_counts.followers):
        for node, ngram in {0: ngrams[:, 0], len(followers) - 1: ngrams[:, -1]}.items():
            yield depth, node, ngram[:depth], trie_counts.counts[depth][
                node
            ], followers[node]


def _write_shard_values(
    shard_stats: DataFrame, model_dir: str, discounts: Sequence[float], strength: float
) -> None:
    """Aggregate counts for contexts that span shards, then write each shard's smoothed values."""

    def write_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                counts, followers = (
                    [unpack_integers(pa.array([level])) for level in row[name]]
                    for name in ("counts", "followers")
                )
                for context in row["seams"]:
                    counts[context["depth"]][context["node"]] = context["count"]
                    followers[context["depth"]][context["node"]] = context["followers"]
                levels = mmap_arrays(f"{model_dir}/levels/{row['shard']}")
                values = smooth(
                    levels, TrieCounts(counts, followers), discounts, strength
                )
                write_arrays(f"{model_dir}/values/{row['shard']}", values)
            yield batch.select(["shard"])

    boundary_totals = shard_stats.select("shard", inline("seams")).selectExpr(
        "shard",
        """struct(depth, node, sum(count) OVER (PARTITION BY context) AS count,
            sum(followers) OVER (PARTITION BY context) AS followers) AS seam""",
    )
    totals_by_shard = boundary_totals.groupBy("shard").agg(
        collect_list("seam").alias("seams")
    )
    shards = partition_by_shard(shard_stats.drop("seams")).join(
        totals_by_shard.hint("shuffle_hash"), "shard"
    )
    shards.mapInArrow(write_values, "shard long").write.format("noop").mode(
        "append"
    ).save()
