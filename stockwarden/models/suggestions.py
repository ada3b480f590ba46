"""Suggest data quality rules by profiling the loaded data.

The first pass computes approximate statistics (sketches) for every column, from which candidate
rules are derived. The second pass counts exactly how many rows fail each rule. A suggestion's
`fails_if` is a Spark SQL predicate that can be added to the rule catalogue as a `RowRule`, except
for functional dependencies, which span multiple rows.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, groupby, permutations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from stockwarden.actions import run_concurrently
from stockwarden.functions.days import LANDING_DATE
from stockwarden.functions.parsing import as_number, literal
from stockwarden.operators.rows import aggregate_by, union_all
from stockwarden.sources.files import child
from stockwarden.sources.schemas import MASTERS, Table, TableProvider
from stockwarden.sources.scratch import materialize, temporary_folder

MIN_COMMON_SHARE = 0.005
TAIL_SHARE = 0.005
RARE_SHARE = 0.02
MIN_ROWS_PER_ID = 5

_SHAPE_CLASSES = {"A": "[A-Z]", "a": "[a-z]", "9": "[0-9]"}


@dataclass(frozen=True)
class SuggestionThresholds:
    """Thresholds a rule must meet to be suggested. All rows are scanned regardless.

    A rule must be checked against at least `min_rows` rows, with a failure rate of at most
    `max_failing_share`. It may list up to `max_allowed_values` values or `max_formats` formats;
    a column that needs more gets no rule of that kind.
    """

    min_rows: int = 30
    max_failing_share: float = 0.03
    max_allowed_values: int = 20
    max_formats: int = 2


@dataclass(frozen=True)
class _RuleCandidate:
    """A candidate rule for a column: its profiling aggregate and failure condition builder."""

    column: str
    kind: str
    sketch: str
    condition: Callable[[object, int], str | None]


def _common(top: list[Row], rows: int, most: int) -> list[str]:
    """Return up to `most` frequent items, or an empty list if they cover under 90% of rows."""
    min_count = max(2, MIN_COMMON_SHARE * rows)
    frequent_items = [
        (item, count) for item, count in top if item is not None and count >= min_count
    ][:most]
    covered_rows = sum(count for _item, count in frequent_items)
    return (
        sorted(item for item, _count in frequent_items)
        if covered_rows >= 0.9 * rows
        else []
    )


def _allowed_values_condition(
    column: str, most: int, top: list[Row], rows: int
) -> str | None:
    values = _common(top, rows, most)
    return f"{column} NOT IN ({', '.join(map(literal, values))})" if values else None


def _format_condition(column: str, most: int, top: list[Row], rows: int) -> str | None:
    patterns = [
        "".join(
            f"{_SHAPE_CLASSES.get(symbol, re.escape(symbol))}{{{len(list(run))}}}"
            for symbol, run in groupby(mask)
        ).replace("{1}", "")
        for mask in _common(top, rows, most)
        if "9" in mask and not re.fullmatch(r"-?[9.]+", mask)
    ]
    return (
        f"{column} NOT RLIKE {literal('^(' + '|'.join(patterns) + ')$')}"
        if patterns
        else None
    )


def _range_condition(value: str, sketch: Row, rows: int) -> str | None:
    """Build an out-of-range predicate, padding the percentile range by its width on each side.

    The lower bound is clamped to 0 when negative values are rare.
    """
    if sketch.known < 0.9 * rows:
        return None
    low, rare_quantile, high = sketch.bulk
    if not math.isfinite(2 * (abs(low) + abs(high))):
        return None
    lower_bound = math.floor(2 * low - high)
    upper_bound = math.ceil(2 * high - low)
    return f"{value} NOT BETWEEN {max(lower_bound, 0) if rare_quantile >= 0 else lower_bound} AND {upper_bound}"


def _build_range_candidate(
    column: str, kind: str, value: str, sketched: str | None = None
) -> _RuleCandidate:
    sketched = sketched or value
    quantiles_expr = f"percentile_approx({sketched}, array{(TAIL_SHARE, RARE_SHARE, 1 - TAIL_SHARE)}, 1000)"
    sketch = f"struct(count({sketched}) AS known, {quantiles_expr} AS bulk)"
    return _RuleCandidate(column, kind, sketch, partial(_range_condition, value))


def _iter_rule_candidates(
    table: Table, has_landing_time: bool, standards: SuggestionThresholds
) -> Iterator[_RuleCandidate]:
    top_k = max(standards.max_allowed_values, standards.max_formats) + 1
    top_k_template = f"approx_top_k({{}}, {top_k}, {max(top_k, 2048)})"
    for name, dtype in table.columns.items():
        yield _RuleCandidate(
            name, "complete", "0", lambda *_sketch, name=name: f"{name} IS NULL"
        )
        if dtype == "double":
            yield _build_range_candidate(name, "range", name)
        if dtype == "string":
            mask_expr = f"mask({name}, 'A', 'a', '9')"
            format_condition = partial(_format_condition, name, standards.max_formats)
            yield _RuleCandidate(
                name, "format", top_k_template.format(mask_expr), format_condition
            )
        if dtype == "string" and not name.endswith("_id"):
            values_condition = partial(
                _allowed_values_condition, name, standards.max_allowed_values
            )
            yield _RuleCandidate(
                name, "allowed_values", top_k_template.format(name), values_condition
            )
        if table in MASTERS:
            numeric_expr = f"if({name} RLIKE '^[ 0-9.+-]+$', {as_number(name)}, NULL)"
            yield _build_range_candidate(
                name, "range", f"try_cast({name} AS double)", sketched=numeric_expr
            )

    date_exprs = {
        name: name for name, dtype in table.columns.items() if dtype == "date"
    }
    date_exprs |= {"landed_at": LANDING_DATE} if has_landing_time else {}
    for start_col, end_col in combinations(date_exprs, 2):
        datediff_expr = f"datediff({date_exprs[end_col]}, {date_exprs[start_col]})"
        yield _build_range_candidate(
            f"{start_col},{end_col}", "days_apart", datediff_expr
        )


def _suggest_row_rules(
    rows: DataFrame, table: Table, standards: SuggestionThresholds
) -> DataFrame:
    candidates = list(
        _iter_rule_candidates(table, "landed_at" in rows.columns, standards)
    )
    row_count, *sketches = rows.selectExpr(
        "count(*)", *(candidate.sketch for candidate in candidates)
    ).first()
    rule_structs = ", ".join(
        f"struct('{candidate.column}' AS column_name, '{candidate.kind}' AS rule_kind,"
        f" {literal(fails_if)} AS fails_if, count(*) AS checked_rows,"
        f" count_if({fails_if}) AS failing_rows)"
        for candidate, sketch in zip(candidates, sketches, strict=True)
        if (fails_if := candidate.condition(sketch, max(row_count, 1)))
    )
    return rows.selectExpr(f"array({rule_structs}) AS rules").selectExpr(
        "inline(rules)"
    )


def _profile_functional_dependencies(rows: DataFrame, table: Table) -> DataFrame | None:
    """For each repeating ID and other string column, count rows that differ from the ID's mode."""
    string_cols = [name for name, dtype in table.columns.items() if dtype == "string"]
    string_cols = [name for name in string_cols if (name,) != table.key]
    dependency_structs = ", ".join(
        f"struct('{key},{dependent}' AS column_name, {key} AS id, {dependent} AS value,"
        f" '{dependent} <> mode({dependent}) OVER (PARTITION BY {key})' AS fails_if)"
        for key, dependent in permutations(string_cols, 2)
        if key.endswith("_id")
    )
    if not dependency_structs:
        return None
    rule_keys = ["column_name", "fails_if"]
    id_value_pairs = (
        rows.groupBy(*string_cols)
        .count()
        .selectExpr(f"inline(array({dependency_structs}))", "count")
        .dropna()
    )
    value_counts = aggregate_by(
        id_value_pairs, [*rule_keys, "id", "value"], count="sum(count)"
    )
    id_counts = aggregate_by(
        value_counts, [*rule_keys, "id"], count="sum(count)", commonest="max(count)"
    )
    rule_stats = aggregate_by(
        id_counts,
        rule_keys,
        ids="count(*)",
        checked_rows="sum(count)",
        failing_rows="sum(count - commonest)",
    )
    supported_rules = rule_stats.filter(f"checked_rows >= {MIN_ROWS_PER_ID} * ids")
    return supported_rules.drop("ids").withColumn("rule_kind", lit("dependency"))


def suggest_table_rules(
    rows: DataFrame,
    table: Table,
    standards: SuggestionThresholds = SuggestionThresholds(),
) -> DataFrame:
    """Suggest completeness, range, allowed-value, format and dependency rules for typed rows."""
    with temporary_folder(rows.sparkSession, "suggestions") as temp_dir:
        rows = materialize(rows, child(temp_dir, table.name))
        rule_dfs = [
            _suggest_row_rules(rows, table, standards),
            _profile_functional_dependencies(rows, table),
        ]
        suggestions = union_all(
            rules for rules in rule_dfs if rules is not None
        ).selectExpr(
            f"'{table.name}' AS table_name",
            "column_name",
            "rule_kind",
            "fails_if",
            "checked_rows",
            "failing_rows",
            "try_divide(failing_rows, checked_rows) AS failing_share",
        )
        supported_rules = suggestions.filter(col("checked_rows") >= standards.min_rows)
        return materialize(
            supported_rules.filter(col("failing_share") <= standards.max_failing_share)
        )


def suggest_rules(
    table_provider: TableProvider,
    tables: Sequence[Table],
    standards: SuggestionThresholds = SuggestionThresholds(),
) -> DataFrame:
    """Suggest rules for multiple tables concurrently."""
    table_dfs = {table: table_provider(table) for table in tables}
    profiling_jobs = [
        partial(suggest_table_rules, table_dfs[table], table, standards)
        for table in tables
    ]
    return union_all(
        run_concurrently(table_dfs[tables[0]].sparkSession, profiling_jobs)
    )
