"""Text statistics (counts and ratios) for the quality rules and the quality classifier.

All statistics are computed per row in O(n log n) time, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stockwarden.llm.documents import (
    WORD_PATTERN,
    select_with_barrier,
    doc_id,
    document_key,
    bind_once,
    text_or_empty,
    words,
)

REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

# Ratio name -> (numerator, denominator). A ratio is 0 when its denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_case_share": ("n_upper_case", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `key`, `doc_id`, the `RATIOS` and their underlying counts for each input row.

    `n_lines` counts lines containing a word, and `n_dup_lines` those duplicating an earlier line.
    `n_repeat_words` counts the words in five-word windows that occur more than once in the text.
    All statistics are zero for null, empty and blank texts.
    """
    tokenized_df = select_with_barrier(
        docs,
        key=document_key(),
        marks=regexp_replace(text_or_empty(), "[a-z ]+", ""),
        words=words(text_or_empty()),
        lines=F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_characters(f"[{SYMBOLS}]"),
        "n_upper_case": _count_characters(r"\p{Lu}"),
        "n_digits": _count_characters(r"\p{N}"),
        "n_punctuation": _count_characters(r"[\p{P}\p{S}]"),
        "n_distinct_words": size(array_distinct("words")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    long_counts = {name: count.cast("long") for name, count in counts.items()}
    ratios = {
        name: coalesce(try_divide(numerator, denominator), lit(0.0))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return select_with_barrier(
        tokenized_df, "key", "key.doc_id", **long_counts
    ).withColumns(ratios)


def with_labels(stats_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join on `doc_id` to labels with a `quality` of 0 or 1, added as the boolean `good`.

    Null ids never match, and ids with conflicting labels are treated as unlabelled.
    """
    labels_by_doc = labels.filter("quality IN (0, 1)").groupBy(doc_id().alias("doc_id"))
    consistent_df = labels_by_doc.agg(avg("quality").alias("quality")).filter(
        "quality IN (0, 1)"
    )
    non_null_df = stats_df.filter("doc_id IS NOT NULL")
    return non_null_df.join(
        consistent_df.selectExpr("doc_id", "quality = 1 AS good"), "doc_id"
    )


def _count_characters(character_class: str) -> Column:
    """Count matches in `marks`, the much shorter text left after removing a-z and spaces."""
    return regexp_count("marks", lit(character_class))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated windows.

    Most texts have no repeats, so windows are compared in full only if duplicate hashes are found.
    """
    starts = sequence(lit(1), size(tokens) - (REPEAT_WINDOW - 1))

    def slice_window(start: Column) -> Column:
        return F.slice(tokens, start, REPEAT_WINDOW)

    def build_window_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", slice_window(start)).alias("words"), start.alias("start")
        )

    hashes = transform(starts, lambda start: xxhash64(slice_window(start)))
    all_distinct = size(array_distinct(hashes)) == size(tokens) - (REPEAT_WINDOW - 1)
    repeated_starts = bind_once(
        sort_array(transform(starts, build_window_struct)), _find_repeated_window_starts
    )
    n_covered = bind_once(sort_array(repeated_starts), _count_covered_words)
    return (
        when(size(tokens) <= REPEAT_WINDOW, 0)
        .when(all_distinct, 0)
        .otherwise(n_covered)
    )


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of duplicate windows. `windows` must be sorted."""

    def has_adjacent_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(windows, index - 1)
        next_window = get(windows, index + 1)
        return (window["words"] == prev_window["words"]) | (
            window["words"] == next_window["words"]
        )

    return F.filter(windows, has_adjacent_duplicate)["start"]


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the sorted `starts`, counting overlaps once."""
    increments = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
