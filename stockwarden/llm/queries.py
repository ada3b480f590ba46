"""Queries that run each corpus operator with default settings on the tables in a directory.

The directory contains `documents.parquet` and, for the two quality operators, `labels.parquet`.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    sha2,
    transform,
)

from stockwarden.llm.bpe import decode_documents, encode_documents, read_ranks
from stockwarden.llm.documents import in_fold
from stockwarden.llm.exact_dedup import find_exact_duplicates
from stockwarden.llm.license_scan import scan_licenses
from stockwarden.llm.line_dedup import dedup_lines
from stockwarden.llm.lm_scoring import score_documents
from stockwarden.llm.lm_training import train_language_model
from stockwarden.llm.mixing import schedule_mix, compute_tempered_targets
from stockwarden.llm.near_dedup import find_near_duplicates
from stockwarden.llm.quality_classifier import score_quality
from stockwarden.llm.quality_rules import judge_documents
from stockwarden.llm.secret_scan import scan_secrets
from stockwarden.sources.files import child

RANKS_FILE = "byte_bpe_50k.tiktoken"
MIN_GOOD_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))


def load_default_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the 50k byte-level BPE vocabulary from a local directory (default: `$TOKENIZER_DIR`)."""
    return read_ranks(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license, its word span, and all detected licenses."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "license_id",
        "dice",
        "get(matches, 0).first_word AS first_word",
        "get(matches, 0).last_word AS last_word",
        "array_join(array_sort(array_distinct(matches.license_id)), ',') AS licenses",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    ranks = load_default_ranks()
    encoded_df = encode_documents(read_table(spark, data_dir, "documents"), ranks)
    return decode_documents(encoded_df, ranks).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by log10 probability under a trigram model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, folds=7)
    model = train_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dropped boilerplate line count and a hash of the remaining text."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        sha2(coalesce("document.text", lit("")), 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, filter result and learned rejecting rule, if any."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return judge_documents(docs, labels).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix weighted by the square root of source size."""
    docs = read_table(spark, data_dir, "documents")
    schedule_df = schedule_mix(docs, compute_tempered_targets(docs))
    return schedule_df.select(
        "document.doc_id", "document.source", *schedule_df.columns[1:]
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical document."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop("key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out a fifth of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = in_fold(0, folds=5)
    return score_quality(docs, labels.filter(~is_held_out)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical exact duplicate after whitespace normalization."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets, using `source` as the owner and `doc_id` as the repository."""
    docs = read_table(spark, data_dir, "documents")

    def count_findings(condition: str) -> Column:
        return expr(f"size(filter(findings, found -> found.{condition}))").cast("long")

    def format_spans(flag: str) -> Column:
        flagged = F.filter("findings", lambda finding: finding[flag])
        spans = transform(
            flagged, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(docs, owner=col("source"), repository=col("doc_id")).select(
        "doc_id",
        *(
            count_findings(f"kind = '{kind}'").alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("reported").alias("spans"),
        count_findings("verdict = 'live'").alias("n_live"),
        count_findings("verdict = 'example'").alias("n_examples"),
    )
