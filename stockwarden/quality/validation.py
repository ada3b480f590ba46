"""Apply a table's validation rules to typed rows.

A checked row has a `failures` bitmask with one bit per rule of its table. The bitmask keeps
shuffles and aggregations small, and is decoded into a `failure_reason` only at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockwarden.operators.duplicates import (
    keep_unique_key_rows,
    flag_repeated,
    flag_repeated_by_month,
)
from stockwarden.operators.skew import fits_single_task, skew_aware_join
from stockwarden.quality.rules import RULES, ParentRule, RowRule, Rule, UniqueKeyRule
from stockwarden.sources.schemas import Table, TableProvider

REASON_SEPARATOR = "; "
PASSED = "failures = 0"
FAILED = "failures <> 0"


def _rules_of_type(table: Table, rule_type: type[Rule]) -> list:
    return [rule for rule in RULES[table] if isinstance(rule, rule_type)]


def _rule_bitmask(table: Table, rule: Rule) -> int:
    return 1 << RULES[table].index(rule)


def has_unique_key(table: Table) -> bool:
    """Return whether the table has a unique key rule, which requires a shuffle to check."""
    return bool(_rules_of_type(table, UniqueKeyRule))


def fails_rule_sql(table: Table, rule: Rule) -> str:
    """Return a SQL predicate that is true if a checked row fails the rule."""
    return f"((failures & {_rule_bitmask(table, rule)}) <> 0)"


def reason_contains_rule_sql(rule: Rule) -> str:
    """Return a SQL predicate that is true if a stored `failure_reason` contains the rule."""
    return f"array_contains(split(failure_reason, '{REASON_SEPARATOR}'), '{rule.name}')"


def add_failure(
    checked_df: DataFrame, table: Table, rule: Rule, condition: str
) -> DataFrame:
    """Set the rule's failure bit on rows that match the SQL condition."""
    mask_sql = f"if({condition}, {_rule_bitmask(table, rule)}, 0)"
    return checked_df.withColumn("failures", expr(f"failures | {mask_sql}"))


def clear_failure(
    checked_df: DataFrame, table: Table, rule: Rule, condition: str
) -> DataFrame:
    """Clear the rule's failure bit on rows that match the SQL condition."""
    mask_sql = f"if({condition}, {_rule_bitmask(table, rule)}, 0)"
    return checked_df.withColumn("failures", expr(f"failures & ~{mask_sql}"))


def with_failures(stored_df: DataFrame, table: Table) -> DataFrame:
    """Rebuild the `failures` bitmask from each stored row's `failure_reason`."""
    mask_exprs = (
        f"if({reason_contains_rule_sql(rule)}, {_rule_bitmask(table, rule)}, 0)"
        for rule in RULES[table]
    )
    return stored_df.withColumn(
        "failures", expr(f"if(failure_reason = '', 0, {' | '.join(mask_exprs)})")
    )


def with_failure_reason(checked_df: DataFrame, table: Table) -> DataFrame:
    """Decode `failures` into the names of the failed rules; passing rows get an empty string."""
    rule_names_sql = ", ".join(
        f"if({fails_rule_sql(table, rule)}, '{rule.name}', NULL)"
        for rule in RULES[table]
    )
    reason_sql = f"if({PASSED}, '', concat_ws('{REASON_SEPARATOR}', {rule_names_sql}))"
    return checked_df.withColumn("failure_reason", expr(reason_sql))


def _check_row_rules(df: DataFrame, table: Table) -> DataFrame:
    mask_exprs = [
        f"if({rule.fails_if}, {_rule_bitmask(table, rule)}, 0)"
        for rule in _rules_of_type(table, RowRule)
    ]
    return df.withColumn("failures", expr(" | ".join(mask_exprs)))


def check_without_uniqueness(
    df: DataFrame,
    table: Table,
    get_parent: TableProvider,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add `failures` for row and foreign key rules only, as streaming jobs and upserts require.

    `get_parent` returns the rows of a referenced table. Duplicate parent keys cause no fan-out.
    `probe` is an optional, cheaper-to-read DataFrame with the same ids, used to detect hot keys.
    """
    probe = df if probe is None else probe
    checked_df = _check_row_rules(df, table)
    for rule in _rules_of_type(table, ParentRule):
        join_key = rule.parent.key
        lookup_df = (
            get_parent(rule.parent)
            .select(*join_key)
            .distinct()
            .selectExpr("*", "true AS _known")
        )
        checked_df = skew_aware_join(checked_df, lookup_df, join_key, probe=probe)
        checked_df = add_failure(checked_df, table, rule, "_known IS NULL").drop(
            "_known"
        )
    return checked_df.selectExpr(*df.columns, "failures")


def check(
    df: DataFrame,
    table: Table,
    get_parent: TableProvider,
    by_month: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add `failures` for all of the table's rules without dropping or duplicating rows.

    With `by_month`, a table that `has_unique_key` is laid out for writing its month partitions.
    `probe` is an optional, cheaper-to-read DataFrame with the same ids and keys.
    """
    probe = df if probe is None else probe
    checked_df = check_without_uniqueness(df, table, get_parent, probe)
    flag_duplicates = flag_repeated_by_month if by_month else flag_repeated
    for rule in _rules_of_type(table, UniqueKeyRule):
        flagged_df = flag_duplicates(checked_df, table.key, "_repeated", probe=probe)
        checked_df = add_failure(flagged_df, table, rule, "_repeated").drop("_repeated")
    return checked_df


def filter_valid_rows(
    df: DataFrame, table: Table, get_parent: TableProvider
) -> DataFrame:
    """Return the rows that would pass `check`, without computing failure reasons for the rest."""
    filtered_df = _check_row_rules(df, table)
    probe = df
    for rule in _rules_of_type(table, ParentRule):
        parent_keys = get_parent(rule.parent).select(*rule.parent.key)
        # A semi join cannot fan out, so a small set of keys does not need deduplicating.
        lookup_df = (
            parent_keys if fits_single_task(parent_keys) else parent_keys.distinct()
        )
        filtered_df = skew_aware_join(
            filtered_df, lookup_df, rule.parent.key, "left_semi", probe=df
        )
        probe = probe.dropna(subset=rule.parent.key)
    # Rows that fail a row rule are filtered out last because they still count as duplicates.
    for rule in _rules_of_type(table, UniqueKeyRule):
        filtered_df = keep_unique_key_rows(
            filtered_df, table.key, rule.cluster_by, probe
        )
    return filtered_df.filter(PASSED).selectExpr(*df.columns)
