"""Interpretable quality rules: a decision list learned by sequential covering.

A rule is a conjunction of thresholds on text statistics. It is grown on two thirds of the labelled
rows, one condition at a time by information gain, and pruned on the remaining third. The rows it
covers are then removed and the next rule is learned from the rest. All counts are aggregated in
Spark over the full labelled dataset; only histograms are collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, lit, log2, pmod, xxhash64

from stockwarden.llm.documents import join_document_results
from stockwarden.llm.statistics import RATIOS, compute_text_statistics, with_labels
from stockwarden.sources.scratch import materialize

FEATURES = ("n_words", *RATIOS)

# Applied regardless of labels: reject texts too short to assess or with over 20% repeated words.
BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

MIN_PRECISION = 0.8
MIN_COVERAGE = 0.005

# Histograms use logarithmic bins, so their size is bounded by the range of a double.
_BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a tuple of SQL conditions. The first matching rule rejects a row."""

    rules: tuple[tuple[str, ...], ...] = ()

    def sql(self) -> str:
        """Build a CASE expression returning the rejecting rule's text, or null if none matches."""
        branches = [f"WHEN {rule} THEN '{rule}'" for rule in map(_all_of, self.rules)]
        return f"CASE {' '.join(branches)} END" if branches else "CAST(NULL AS string)"

    def rejecting_rule(self) -> Column:
        """Return the `sql` expression as a Column."""
        return expr(self.sql())


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn a decision list from the labelled documents and apply it to all documents.

    Returns the output of `compute_text_statistics` plus `base_failed`, the learned `rule` that
    rejects the row (if any) and `kept`. Null, empty and very short texts fail the base rule.
    Without usable labels, only the base rule applies. Rows with null or duplicate ids are evaluated
    on their own text like any other row. Empty input produces empty output.
    """
    stats_df = materialize(compute_text_statistics(docs))
    return apply_rules(stats_df, learn_decision_list(with_labels(stats_df, labels)))


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter out the documents rejected by `judge_documents`, preserving all input columns."""
    rejected_keys_df = judge_documents(docs, labels).filter("NOT kept").select("key")
    return join_document_results(docs, rejected_keys_df, "left_anti").select("row.*")


def apply_rules(stats_df: DataFrame, decision_list: DecisionList) -> DataFrame:
    """Add the `base_failed`, `rule` and `kept` columns to text statistics."""
    rule_columns = {
        "base_failed": expr(BASE_RULE),
        "rule": decision_list.rejecting_rule(),
    }
    passes_rules = expr("NOT base_failed AND rule IS NULL")
    return stats_df.withColumns(rule_columns).withColumn("kept", passes_rules)


def learn_decision_list(
    labelled_df: DataFrame,
    features: Sequence[str] = FEATURES,
    min_precision: float = MIN_PRECISION,
    min_coverage: float = MIN_COVERAGE,
) -> DecisionList:
    """Learn rules over non-negative `features` that match rows where `good` is false.

    Training stops at the first rule whose precision is below `min_precision`, or that covers fewer
    than two bad rows or less than a `min_coverage` fraction of them. Rows with identical features
    hash to the same split, so duplicates cannot leak between the growing and pruning sets.
    """
    for_pruning = (pmod(xxhash64(*features), lit(3)) == 0).alias("for_pruning")
    train_df = materialize(
        labelled_df.select(*features, "good", for_pruning).hint("rebalance")
    )
    n_uncovered_bad = train_df.filter("NOT good").count()
    min_support = max(2, min_coverage * n_uncovered_bad)
    decision_list = DecisionList()
    while n_uncovered_bad >= min_support:
        uncovered_df = train_df.filter(decision_list.rejecting_rule().isNull())
        unpruned_rule = _grow_rule(uncovered_df.filter("NOT for_pruning"), features)
        if not unpruned_rule:
            break
        rule, n_bad, n_good = _prune_rule(uncovered_df, unpruned_rule)
        if n_bad < min_support or n_bad < min_precision * (n_bad + n_good):
            break
        decision_list = DecisionList((*decision_list.rules, rule))
        n_uncovered_bad -= n_bad
    return decision_list


@dataclass(frozen=True, order=True)
class _Split:
    """A candidate condition, ordered by information gain with ties broken by margin."""

    gain: float
    margin: float
    condition: str
    good_rows: int


def _all_of(conditions: Sequence[str]) -> str:
    return " AND ".join(conditions) or "true"


def _grow_rule(df: DataFrame, features: Sequence[str]) -> tuple[str, ...]:
    """Greedily add conditions until no good row is covered or no split improves precision."""
    conditions: tuple[str, ...] = ()
    while True:
        bins = _compute_histograms(df.filter(_all_of(conditions)), features)
        bins_by_feature = groupby(bins, lambda row: row.feature)
        best_split = max(
            (
                split
                for _, group in bins_by_feature
                for split in _iter_candidate_splits(list(group))
            ),
            default=None,
        )
        if best_split is None:
            return conditions
        conditions += (best_split.condition,)
        if best_split.good_rows == 0:
            return conditions


def _compute_histograms(df: DataFrame, features: Sequence[str]) -> list[Row]:
    unpivoted_df = df.unpivot("good", list(features), "feature", "value")
    bins_df = unpivoted_df.groupBy(
        "feature", floor(log2("value") * _BINS_PER_DOUBLING)
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count_if(~col("good")).alias("bad"),
        count_if("good").alias("good"),
    )
    return sorted(bins_df.collect(), key=lambda row: (row.feature, row.low))


def _iter_candidate_splits(bins: list[Row]) -> Iterator[_Split]:
    """Yield the splits between a feature's adjacent bins that increase the fraction of bad rows."""
    total_bad = sum(row.bad for row in bins)
    total_good = sum(row.good for row in bins)
    bad_below = good_below = 0
    for lower_bin, upper_bin in pairwise(bins):
        bad_below = bad_below + lower_bin.bad
        good_below = good_below + lower_bin.good
        threshold = _round_number_between(lower_bin.high, upper_bin.low)
        margin = (upper_bin.low - lower_bin.high) / (bins[-1].high - bins[0].low)
        counts = {
            "<": (bad_below, good_below),
            ">=": (total_bad - bad_below, total_good - good_below),
        }
        for operator, (n_bad, n_good) in counts.items():
            if n_bad * total_good > total_bad * n_good:
                gain = n_bad * math.log2(
                    n_bad * (total_bad + total_good) / (total_bad * (n_bad + n_good))
                )
                yield _Split(
                    gain,
                    margin,
                    f"{lower_bin.feature} {operator} {threshold!r}",
                    n_good,
                )


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (n for n in candidates if abs(n - midpoint) <= tolerance and n > low),
        float(high),
    )


def _prune_rule(
    df: DataFrame, rule: tuple[str, ...]
) -> tuple[tuple[str, ...], int, int]:
    """Prune a rule to the shortest prefix that minimizes errors on the pruning set.

    The rule is left unchanged if no prefix covers a pruning row. Also returns the counts of bad and
    good rows that the result covers across the growing and pruning sets.
    """
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    agg_exprs = [
        f"""struct(count_if({predicate} AND NOT good) AS bad, count_if({predicate} AND good) AS good,
            sum(if(good, -1, 1)) FILTER (WHERE {predicate} AND for_pruning) AS worth)"""
        for predicate in map(_all_of, prefixes)
    ]
    prefix_stats = df.selectExpr(*agg_exprs).first()
    scores = [stats.worth or 0 for stats in prefix_stats]
    best_index = -1 if prefix_stats[0].worth is None else scores.index(max(scores))
    return (
        prefixes[best_index],
        prefix_stats[best_index].bad,
        prefix_stats[best_index].good,
    )
