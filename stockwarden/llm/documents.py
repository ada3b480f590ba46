"""Helpers for document text, words and keys, shared by all corpus operators.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Null text is treated as empty.
Reports ignore all other columns, and functions that return documents pass them through unchanged,
regardless of their names.
"""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    from_json,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text` with nulls replaced by empty strings, and any `extra_columns`."""
    return docs.select(
        doc_id().alias("doc_id"), text_or_empty().alias("text"), *extra_columns
    )


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, using the much faster `lower` when the text is all ASCII."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def document_key() -> Column:
    """Return a non-null (id, text hash) key that distinguishes rows with null or duplicate ids."""
    return struct(
        doc_id().alias("doc_id"), xxhash64(text_or_empty()).alias("text_hash")
    )


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo `folds` is `fold`. Null ids always match."""
    return coalesce(crc32(doc_id().cast("string")) % folds == fold, lit(True))


def select_with_barrier(
    df: DataFrame, *passthrough: str | Column, **columns: Column
) -> DataFrame:
    """Select `passthrough` and add expensive `columns` behind an optimizer barrier.

    Catalyst inlines a plain projection into downstream filters and lambdas, re-evaluating it for
    every reference or array element. It never inlines the output of a generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select(*passthrough, inline(array(struct(*fields))))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once within an expression, however often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a nested Python value, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_document_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents, packed into a `row` struct, to narrow per-document results on `key`.

    The results grow with the corpus, so this uses a shuffle hash join rather than a broadcast.
    The texts are shuffled once and never sorted.
    """
    packed = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return packed.join(results.hint("shuffle_hash"), "key", how)


def select_documents_by_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the documents whose `key` is in `selected_keys`, deduplicated by key."""
    packed = docs.select(document_key().alias("key"), struct("*").alias("row"))
    keys = selected_keys.select("key").hint("shuffle_hash")
    return packed.dropDuplicates(["key"]).join(keys, "key", "left_semi").select("row.*")
