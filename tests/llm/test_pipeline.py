"""End-to-end corpus pipeline tests on synthetic documents, edge cases and empty input."""

import math
from pathlib import Path

import corpus_pipeline
from stockwarden.llm.bpe import decode_documents
from stockwarden.llm.mixing import BLOCK_SIZE
from stockwarden.llm.queries import load_default_ranks
from stockwarden.sources.scratch import materialize
from tests.helpers import values
from tests.llm import corpora

FOOTER = "Every page of this site ends with the same footer"


def write_tables(spark, data_dir: Path, docs, labels: list) -> str:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    corpora.create_labels_df(spark, labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [
        (doc_id, f"{corpora.generate_text(doc_id)}\n{FOOTER}")
        for doc_id in range(100, 340)
    ]
    # Synthetic low-quality documents: prose with symbols after every word.
    low_quality = [
        (doc_id + 300, text.replace(" ", "### ")) for doc_id, text in clean[:30]
    ]
    duplicates = [
        (500, clean[0][1]),
        (501, "Reposted: " + clean[1][1]),
        (502, clean[2][1].upper()),
    ]
    rows = [*clean, *low_quality, *duplicates, *corpora.edge_case_documents()]
    sources = ["hot" if i % 4 else None for i in range(len(rows))]
    docs = corpora.create_documents_df(spark, rows, source=sources).selectExpr(
        "*", "length(text) AS n_chars"
    )
    labels = [(doc_id, int(doc_id < 400)) for doc_id in range(100, 430, 2)]
    data_dir = write_tables(spark, tmp_path, docs, labels)

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        results[name] = docs = materialize(stage(spark, docs, data_dir))

    deduplicated_ids = [None, -8, 4, 6, 7, 7, *range(100, 340)]
    accepted_ids = values(results["quality_rules"], "doc_id")
    assert accepted_ids == [None, -8, 4, 6, *deduplicated_ids[3:], 500, 501, 502]
    assert values(results["line_dedup"], "doc_id") == accepted_ids
    assert values(results["line_dedup"].filter("text ILIKE '%footer'"), "doc_id") == [
        502
    ]
    assert results["line_dedup"].filter("n_chars != length(text)").isEmpty()
    assert values(results["near_dedup"], "doc_id") == deduplicated_ids

    mixed_df = results["source_mix"]
    sizes = dict(mixed_df.groupBy("source").count().collect())
    assert sizes[None] == results["near_dedup"].filter("source IS NULL").count()
    assert sum(sizes.values()) < len(deduplicated_ids)
    # The small source's weight is its full document count divided by 80% of the corpus size.
    blocks = {source: math.ceil(size / BLOCK_SIZE) for source, size in sizes.items()}
    assert (
        abs(
            blocks[None]
            - sum(blocks.values()) * sizes[None] / (0.8 * len(deduplicated_ids))
        )
        < 1
    )
    corpora.assert_extra_columns_preserved(mixed_df)

    decoded_df = decode_documents(results["byte_level_bpe"], load_default_ranks())
    assert values(decoded_df, "doc_id", "string(decoded)") == values(
        mixed_df, "doc_id", "text"
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    data_dir = write_tables(
        spark, tmp_path, corpora.create_documents_df(spark, [], source=[]), []
    )
    result_df = corpus_pipeline.run(spark, data_dir)
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "token_ids", "n_tokens"],
        0,
    )
