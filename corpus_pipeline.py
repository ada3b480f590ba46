"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last preserve their input columns. Empty input produces empty
output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from stockwarden.llm.bpe import encode_documents
from stockwarden.llm.line_dedup import dedup_lines
from stockwarden.llm.mixing import mix_documents, compute_tempered_targets
from stockwarden.llm.near_dedup import drop_near_duplicates
from stockwarden.llm.quality_rules import drop_rejected
from stockwarden.llm.queries import load_default_ranks, read_table
from stockwarden.sources.scratch import materialize, new_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules learned from `labels`. Drops null, empty and very short texts."""
    return drop_rejected(docs, read_table(spark, sf_dir, "labels"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents and update `n_chars`. No rows are dropped."""
    cleaned = dedup_lines(docs)
    document = cleaned["document"]
    if "n_chars" in docs.columns:
        length = F.length(document["text"]).cast(docs.schema["n_chars"].dataType)
        n_chars = when(cleaned["n_dropped"] > 0, length).otherwise(document["n_chars"])
        document = document.withField("n_chars", n_chars)
    return cleaned.select(document.alias("document")).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one per group. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, weighted by the square root of their size, until one is exhausted.

    Large sources are downsampled to their weight. Null is treated as a separate source.
    """
    return mix_documents(docs, compute_tempered_targets(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise texts into `doc_id`, `token_ids` and `n_tokens`. Empty texts have no tokens."""
    return encode_documents(docs, load_default_ranks())


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_folder(spark, name))
    return docs
