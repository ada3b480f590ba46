"""Tests for line deduplication against cross-check SQL, and for its incremental sorted-run index."""

import pytest

from stockwarden.llm import queries
from stockwarden.llm.line_dedup import dedup_lines, dedup_new_lines
from stockwarden.llm.line_index import LineIndex
from tests.helpers import values
from tests.llm import corpora

FOOTER = "This footer has exactly forty characters"


def test_query_matches_crosscheck_sql(large_scale_spark, sample_feeds):
    result_df = queries.line_dedup(large_scale_spark, sample_feeds)
    corpora.assert_matches_crosscheck(result_df, sample_feeds, "line_dedup")


def test_line_length_and_document_frequency_thresholds(spark):
    short_line = FOOTER[:39]
    rare_line = FOOTER + "!"
    accented_line = "é" * 40
    rows = [
        (1, f"{FOOTER}\n{short_line}\n{rare_line}\n{rare_line}\n{accented_line}"),
        (2, f"\t {FOOTER.upper()}\r\n{short_line}\n{rare_line}\n{accented_line}\n"),
        (3, f"{short_line}\n{rare_line}\n{accented_line}\n{FOOTER}"),
        (None, FOOTER),
        (4, f"{short_line} \n{accented_line}"),
        (5, f"{FOOTER}\n{short_line}\n{rare_line}\n{FOOTER}\n{accented_line.upper()}"),
    ]
    deduped_df = dedup_lines(corpora.create_documents_df(spark, rows), batches=2)
    assert values(
        deduped_df, "document.doc_id", "n_lines", "n_dropped", "document.text"
    ) == [
        (None, 1, 1, ""),
        (1, 5, 1, f"{short_line}\n{rare_line}\n{rare_line}\n{accented_line}"),
        (2, 5, 1, f"{short_line}\n{rare_line}\n{accented_line}\n"),
        (3, 4, 1, f"{short_line}\n{rare_line}\n{accented_line}"),
        (4, 2, 0, rows[4][1]),
        (5, 5, 0, rows[5][1]),
    ]


def test_reopened_index_compacts_and_batch_replay_is_idempotent(spark, tmp_path):
    def process_batch(batch_name: str, doc_id: int) -> list[str]:
        index = LineIndex(
            spark, str(tmp_path / "the index"), min_documents=3, runs_per_level=2
        )
        docs_df = corpora.create_documents_df(spark, [(doc_id, f"own\n{FOOTER}")])
        return values(dedup_new_lines(docs_df, index, batch_name), "document.text")

    unchanged = [f"own\n{FOOTER}"]
    assert [process_batch("a", 9), process_batch("b", 8), process_batch("b", 8)] == [
        unchanged
    ] * 3
    assert [process_batch("c", 7), process_batch("d", 10)] == [["own"], unchanged]

    index = LineIndex(spark, str(tmp_path / "the index"), min_documents=3)
    assert list(map(len, index.manifest.levels)) == [0, 0, 1]
    assert len(index.retired_runs()) == 6
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("run_")
    ]

    assert process_batch("e", 1) == ["own"]
    (latest_run,), *_ = LineIndex(spark, index.folder, min_documents=3).manifest.levels
    assert (
        spark.read.schema("keeper long")
        .parquet(f"{index.folder}/runs/{latest_run}")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="other thresholds"):
        LineIndex(spark, index.folder)


def test_preserves_edge_case_rows_and_counts_duplicate_rows(spark):
    rows = [*corpora.edge_case_documents(), *[(20, FOOTER)] * 4, (21, FOOTER)]
    deduped_df = dedup_lines(
        corpora.create_documents_df(spark, rows), batches=1
    ).select("document.*")
    expected = [*corpora.edge_case_documents(), *[(20, "")] * 4, (21, FOOTER)]
    assert sorted(values(deduped_df, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )
    corpora.assert_extra_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert dedup_lines(corpora.create_documents_df(spark, [])).collect() == []
    assert LineIndex(spark, str(tmp_path)).common_lines().collect() == []
