"""Exact deduplication using a tree merge of sorted digest runs.

Each input partition sorts its digests into a run with one entry per distinct text. Each round
merges the runs whose ids differ only in their last base-`fan_in` digit; base 2 gives a binomial
tree. Merged runs stay partitioned by digest, so the root of the tree has the same parallelism as
its leaves. After the leaf level, a task sees at most one entry per text from each run being merged,
however many duplicates exist. The texts themselves are never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from stockwarden.llm.documents import (
    WHITESPACE_PATTERN,
    select_with_barrier,
    document_key,
    select_documents_by_key,
    text_or_empty,
)
from stockwarden.sources.scratch import materialize

FAN_IN = 16

# Also match on length and an independent hash to guard against digest collisions.
_DEDUP_KEYS = ["digest", "text_length", "text_check"]

Normaliser = Callable[[Column], Column]


def without_spaces(text: Column) -> Column:
    """Remove all ASCII whitespace."""
    return regexp_replace(text, f"{WHITESPACE_PATTERN}+", "")


def find_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_spaces, fan_in: int = FAN_IN
) -> DataFrame:
    """Group rows by normalised text and select one row to keep from each group.

    Returns one row per input row with `key`, `doc_id`, `keep_id`, `group_size`, `kept` and the
    SHA-256 `digest` of the normalised text. The longest original text is kept, with ties broken by
    smallest id, nulls last. Null and empty texts form one group. Identical rows are all counted,
    and exactly one row per group is marked `kept`. Empty input gives empty output.
    """
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs.")
    hashed_docs = materialize(_hash_documents(docs, normalise))
    duplicates = merge_runs(hashed_docs, fan_in).filter("copies > 1")
    groups = duplicates.select(*_DEDUP_KEYS, col("rank").alias("best"), "copies")

    # Replicate each group's result to every run containing the text, splitting large groups by run.
    groups_by_run = (
        hashed_docs.select("run", *_DEDUP_KEYS).distinct().join(groups, _DEDUP_KEYS)
    )
    best_rank = coalesce("best", "rank")
    return hashed_docs.join(groups_by_run, ["run", *_DEDUP_KEYS], "left").select(
        "key",
        "key.doc_id",
        best_rank["doc_id"].alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (best_rank["place"] == col("rank.place")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_spaces
) -> DataFrame:
    """Keep the row that `find_exact_duplicates` selects from each group, preserving all columns."""
    return select_documents_by_key(
        docs, find_exact_duplicates(docs, normalise).filter("kept")
    )


def merge_runs(hashed_docs: DataFrame, fan_in: int) -> DataFrame:
    """Iteratively merge numbered runs into one with the minimum `rank` and total `copies` per text.

    Spark uses sort-based aggregation for the minimum of a struct, so each round is a sorted merge
    on both sides of its shuffle.
    """
    max_run_id = hashed_docs.agg(F.max("run")).first()[0] or 0
    runs = hashed_docs.select("run", *_DEDUP_KEYS, "rank", lit(1).alias("copies"))
    while True:
        grouped_runs = runs.groupBy(
            expr(f"run div {fan_in}").alias("run"), *_DEDUP_KEYS
        )
        runs = grouped_runs.agg(
            F.min("rank").alias("rank"), F.sum("copies").alias("copies")
        )
        max_run_id //= fan_in
        if max_run_id == 0:
            return runs.drop("run")


def _hash_documents(docs: DataFrame, normalise: Normaliser) -> DataFrame:
    normalised = select_with_barrier(
        docs,
        key=document_key(),
        length=length(text_or_empty()),
        text=normalise(text_or_empty()),
    )
    rank = struct(
        (-col("length")).alias("shortness"),
        col("key.doc_id").isNull().alias("unnamed"),
        "key.doc_id",
        "key.text_hash",
        monotonically_increasing_id().alias("place"),
    )
    return normalised.select(
        "key",
        spark_partition_id().alias("run"),
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").alias("text_length"),
        xxhash64("text").alias("text_check"),
        rank.alias("rank"),
    )
