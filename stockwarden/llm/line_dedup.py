"""Line-level deduplication to remove boilerplate: long lines shared by many documents.

Texts are split on line feeds. Each line is normalised by trimming ASCII whitespace and lower-casing
A to Z. A normalised line is common if it has at least `min_length` code points and occurs in at
least `min_documents` rows. Common lines are kept only in the document with the largest id.

All functions in this module treat a null or empty text as one empty line and leave it unchanged. A
document whose lines are all removed is kept with an empty text. Duplicate rows count as separate
documents and get the same result. Null ids sort first. Empty input gives an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    transform,
    unhex,
    when,
)

from stockwarden.llm.documents import (
    WHITESPACE_CHARS,
    ascii_lower,
    select_with_barrier,
    document_key,
    join_document_results,
    text_or_empty,
)
from stockwarden.llm.line_index import MIN_DOCUMENTS, MIN_LENGTH, LineIndex
from stockwarden.operators.skew import skew_aware_join
from stockwarden.sources.scratch import materialize, new_folder

NUM_BATCHES = 4


def dedup_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = MIN_LENGTH,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Build a new index over the whole corpus in `batches` batches and remove the common lines.

    Returns `document` (a struct of the input columns with the cleaned text), `n_lines` (the line
    count before cleaning) and `n_dropped`. The result does not depend on the number of batches.
    """
    if batches < 1:
        raise ValueError("There must be at least one batch.")
    spark = docs.sparkSession
    index = LineIndex(spark, new_folder(spark, "line-index"), min_documents, min_length)
    batched_df = _hash_lines(docs, min_length).withColumn(
        "batch", pmod(F.hash("key"), lit(batches))
    )
    folder = new_folder(spark, "line-hashes")
    batched_df.write.partitionBy("batch").parquet(folder)
    hashed_df = spark.read.schema(batched_df.schema).parquet(folder)
    for batch_id in range(batches):
        index.add(
            str(batch_id),
            _explode_line_hashes(hashed_df.filter(col("batch") == batch_id)),
        )
    return _remove_common_lines(docs, hashed_df, index)


def dedup_new_lines(docs: DataFrame, index: LineIndex, batch_id: str) -> DataFrame:
    """Add a batch to a persistent index and remove all currently common lines from that batch.

    For these documents, the result matches running `dedup_lines` over all batches so far. Indexing
    is idempotent: rerunning a batch does not count it twice.
    """
    hashed_df = materialize(_hash_lines(docs, index.manifest.min_length))
    index.add(batch_id, _explode_line_hashes(hashed_df))
    return _remove_common_lines(docs, hashed_df, index)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Hash each normalised line with SHA-256 truncated to 128 bits; short lines map to null."""

    def hash_if_long(line: Column) -> Column:
        return when(
            length(line) >= min_length, sha2(ascii_lower(line), 256).substr(1, 32)
        )

    trimmed = transform(
        split(text_or_empty(), "\n"), lambda line: btrim(line, lit(WHITESPACE_CHARS))
    )
    return docs.select(
        document_key().alias("key"), transform(trimmed, hash_if_long).alias("hashes")
    )


def _explode_line_hashes(hashed_df: DataFrame) -> DataFrame:
    exploded_df = hashed_df.select(
        "key.doc_id", explode(array_distinct("hashes")).alias("hex")
    )
    return exploded_df.filter("hex IS NOT NULL").select(
        "doc_id", unhex("hex").alias("line_hash")
    )


def _remove_common_lines(
    docs: DataFrame, hashed_df: DataFrame, index: LineIndex
) -> DataFrame:
    numbered_df = hashed_df.select("key", posexplode("hashes").alias("number", "hex"))
    lines_df = numbered_df.filter("hex IS NOT NULL").selectExpr(
        "key", "number", "unhex(hex) AS line_hash"
    )
    common_df = skew_aware_join(
        lines_df, materialize(index.common_lines()), ["line_hash"], "inner"
    )
    duplicates_df = common_df.filter("NOT key.doc_id <=> keeper")
    dropped_lines_df = duplicates_df.groupBy("key").agg(
        collect_set("number").alias("dropped")
    )

    joined_df = select_with_barrier(
        join_document_results(docs, dropped_lines_df, "left"),
        "row",
        "dropped",
        lines=split(coalesce("row.text", lit("")), "\n"),
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(kept_positions, lambda pos: col("lines")[pos]), "\n"
    )
    text = when(col("dropped").isNull(), col("row.text")).otherwise(cleaned_text)
    return joined_df.select(
        col("row").withField("text", text).alias("document"),
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )
