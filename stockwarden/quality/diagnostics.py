"""Diagnose why rows were quarantined and which feeds they came from."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lit, row_number

from stockwarden.functions.days import LANDING_LAG, utc_date
from stockwarden.functions.parsing import is_blank
from stockwarden.operators.duplicates import flag_repeated
from stockwarden.operators.rows import aggregate_by
from stockwarden.operators.skew import skew_aware_join
from stockwarden.quality.rules import KNOWN_ORDER
from stockwarden.quality.validation import (
    FAILED,
    PASSED,
    REASON_SEPARATOR,
    reason_contains_rule_sql,
)
from stockwarden.sources.schemas import INVENTORY, STORE_PRODUCT_KEY
from stockwarden.sources.scratch import materialize

FRESH_DAYS = 2
LATE_AFTER_DAYS = 2

# The frequent-items sketch's error is under 0.1% of the row count, so a 0.75% threshold keeps
# every id with at least 1% of the rows and none with less than 0.5%.
SKETCH_ITEMS = 8192
FREQUENT_SHARE = 0.0075


def find_duplicate_keys(inventory: DataFrame) -> DataFrame:
    """List the duplicate keys in typed inventory rows; a single version means exact duplicates."""
    duplicates = flag_repeated(inventory, INVENTORY.key, "is_repeated").filter(
        "is_repeated"
    )
    versions = aggregate_by(
        duplicates,
        list(INVENTORY.columns),
        copies="count(*)",
        first_landed="min(landed_at)",
        last_landed="max(landed_at)",
    )
    return aggregate_by(
        versions,
        INVENTORY.key,
        copies="sum(copies)",
        versions="count(*)",
        days_apart=f"datediff({utc_date('max(last_landed)')}, {utc_date('min(first_landed)')})",
    )


def count_orphan_causes(
    quarantined_shipments: DataFrame, all_orders: DataFrame
) -> DataFrame:
    """Count orphan shipments by supplier and cause: blank order id, unknown or quarantined order."""
    per_order = aggregate_by(
        quarantined_shipments.filter(reason_contains_rule_sql(KNOWN_ORDER)),
        ["supplier_id", "po_id"],
        shipment_rows="count(*)",
        only_reason_rows=f"count_if(failure_reason = '{KNOWN_ORDER.name}')",
        quantity_received="sum(quantity_received)",
    )
    order_ids = (
        all_orders.select("po_id").distinct().withColumn("was_delivered", lit(True))
    )
    cause_sql = f"""CASE
        WHEN {is_blank("po_id")} THEN 'no_po_id'
        WHEN was_delivered THEN 'order_quarantined'
        ELSE 'order_unknown'
    END AS cause"""
    return aggregate_by(
        skew_aware_join(materialize(per_order), order_ids, ["po_id"]).selectExpr(
            "*", cause_sql
        ),
        ["supplier_id", "cause"],
        shipment_rows="sum(shipment_rows)",
        only_reason_rows="sum(only_reason_rows)",
        quantity_received="sum(quantity_received)",
    )


def feed_health(
    checked_inventory: DataFrame, stores: DataFrame, as_of: date
) -> DataFrame:
    """Report feed pass rate, timeliness and freshness per store, including stores with no rows."""
    feed_stats = aggregate_by(
        checked_inventory.withColumn("landing_lag", expr(LANDING_LAG)),
        ["store_id"],
        input_rows="count(*)",
        quarantined_rows=f"count_if({FAILED})",
        row_pass_rate=f"count_if({PASSED}) / count(*)",
        late_rows=f"count_if(landing_lag > {LATE_AFTER_DAYS})",
        future_rows="count_if(landing_lag < 0)",
        latest_event_date=f"max(if({PASSED} AND event_date <= DATE'{as_of}', event_date, NULL))",
    )
    is_fresh = f"datediff(DATE'{as_of}', latest_event_date) <= {FRESH_DAYS}"
    return (
        stores.select("store_id")
        .dropna()
        .distinct()
        .join(feed_stats, "store_id", "left")
        .fillna(0, ["input_rows", "quarantined_rows", "late_rows", "future_rows"])
        .selectExpr("*", f"if({is_fresh}, 'Fresh', 'Stale') AS freshness_status")
    )


def frequent_failure_keys(quarantined_inventory: DataFrame) -> DataFrame:
    """Find the store and product ids that each account for about 1% or more of quarantined rows.

    Merges fixed-size sketches to avoid shuffling every id. Nulls are counted exactly.
    """
    top_k = int(2 / FREQUENT_SHARE)

    def build_top_k_sql(column: str) -> str:
        return f"""array_append(
            filter(approx_top_k({column}, {top_k}, {SKETCH_ITEMS}), top -> top.item IS NOT NULL),
            struct(string(NULL) AS item, count_if({column} IS NULL) AS count))"""

    entries = ", ".join(
        f"'{column}', {build_top_k_sql(column)}" for column in STORE_PRODUCT_KEY
    )
    return (
        quarantined_inventory.selectExpr(
            f"map({entries}) AS found", "count(*) AS total"
        )
        .selectExpr("explode(found) AS (key_column, ids)", "total AS quarantined_rows")
        .selectExpr(
            "key_column",
            "inline(ids) AS (key_value, estimated_rows)",
            "quarantined_rows",
        )
        .filter(f"estimated_rows > {FREQUENT_SHARE} * quarantined_rows")
    )


def sample_for_review(
    quarantined_inventory: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample `size` failing rows per rule, uniformly and without replacement, for manual review.

    Each row gets an exponential waiting time derived from a hash of the seed and its content. The
    smallest times are selected, so the sample is independent of partitioning and row order.
    Identical rows are collapsed to a count and sampled using order statistics: the gap between the
    (k - 1)-th and k-th smallest of n times is exponential with rate n - k + 1.
    """
    output_columns = [*INVENTORY.key, "failure_reason"]
    candidates = materialize(
        aggregate_by(quarantined_inventory, output_columns, copies="count(*)")
    ).selectExpr(
        "*", f"explode(split(failure_reason, '{REASON_SEPARATOR}')) AS rule_name"
    )
    hash_sql = (
        f"xxhash64({seed}L, rule_name, to_json(struct({', '.join(output_columns)})), k)"
    )
    uniform_sql = f"(shiftrightunsigned({hash_sql}, 12) + 0.5D) / pow(2, 52)"
    ranks_sql = f"sequence(1, int(least(copies, {size})))"
    gaps_sql = f"transform({ranks_sql}, k -> -ln({uniform_sql}) / (copies - k + 1))"
    wait_times = (
        candidates.selectExpr("*", f"{gaps_sql} AS gaps")
        .selectExpr("*", f"explode({ranks_sql}) AS copy")
        .selectExpr(
            "*",
            "aggregate(slice(gaps, 1, copy), 0D, (wait, gap) -> wait + gap) AS wait",
        )
    )
    # Spark also applies this limit before the shuffle: each task emits up to `size` rows per rule.
    row_num = row_number().over(
        Window.partitionBy("rule_name").orderBy("wait", *output_columns)
    )
    sampled = wait_times.withColumn("sample_no", row_num).filter(f"sample_no <= {size}")
    totals = aggregate_by(candidates, ["rule_name"], failed_row_count="sum(copies)")
    with_totals = sampled.join(totals, "rule_name")
    return with_totals.select(
        "rule_name", "sample_no", "failed_row_count", *output_columns
    )
