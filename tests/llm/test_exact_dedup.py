"""Tests for exact deduplication against cross-check SQL and hand-computed results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from stockwarden.llm import queries
from stockwarden.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.helpers import values
from tests.llm import corpora


def test_query_matches_crosscheck_sql(spark, sample_feeds):
    result_df = queries.exact_dedup(spark, sample_feeds)
    corpora.assert_matches_crosscheck(result_df, sample_feeds, "exact_dedup")


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab"),
        (5, "a b"),
        (3, "ab\n"),
        (None, " ab"),
        (2, "aB"),
        (4, "a\u00a0b"),
    ]
    result_df = find_exact_duplicates(corpora.create_documents_df(spark, rows))
    assert values(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, 3, 4, False),
        (1, 3, 4, False),
        (2, 2, 1, True),
        (3, 3, 4, True),
        (4, 4, 1, True),
        (5, 3, 4, False),
    ]


@pytest.mark.parametrize("fan_in", [2, 16])
def test_counts_skewed_duplicate_group_for_any_fan_in(large_scale_spark, fan_in):
    ids_df = large_scale_spark.range(0, 3000, numPartitions=11)
    docs_df = ids_df.selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'flood', string(id)) AS text"
    )
    result_df = find_exact_duplicates(docs_df, fan_in=fan_in)
    summary_df = result_df.groupBy("group_size").agg(
        count_if("kept"), F.max("keep_id"), count("*")
    )
    assert sorted(map(tuple, summary_df.collect())) == [
        (1, 2000, 2999, 2000),
        (1000, 1, 1, 1000),
    ]


def test_merges_eight_runs_in_three_sort_aggregate_rounds(spark):
    exprs = [
        "id AS run",
        "id % 3 AS digest",
        "id % 2 AS text_length",
        "id % 5 AS text_check",
    ]
    plan = corpora.get_executed_plan(
        merge_runs(spark.range(8).selectExpr(*exprs, "struct(id) AS rank"), 2)
    )
    assert (plan.count("Exchange"), plan.count("SortAggregate")) == (3, 6)


def test_deduplicates_edge_cases_to_one_row_per_group(spark):
    docs_df = corpora.create_documents_df(spark, corpora.edge_case_documents())
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id") == [None, -8, 3, 4, 6, 7, 7, 2**62]
    corpora.assert_extra_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(corpora.create_documents_df(spark, [])).collect() == []
