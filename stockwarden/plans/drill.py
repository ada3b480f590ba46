"""Fault injection: corrupt a sample of clean inventory rows to see which faults the rules catch."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from stockwarden.operators.ordered import with_row_number
from stockwarden.quality import validation
from stockwarden.quality.routing import quarantine_rows
from stockwarden.run import Run
from stockwarden.sources.csv_files import read_csv, write_csv
from stockwarden.sources.feeds import cast_to_schema
from stockwarden.sources.files import child
from stockwarden.sources.schemas import INVENTORY, TableProvider
from stockwarden.sources.scratch import materialize

MAX_RATE = 0.5

# Maps each issue to the column it corrupts and the SQL for the new value, in sampling order.
FAULT_TYPES = {
    "null_product_id": ("product_id", "NULL"),
    "null_store_id": ("store_id", "NULL"),
    "negative_inventory_on_hand": (
        "inventory_on_hand",
        "coalesce(-abs(inventory_on_hand), -1)",
    ),
    "negative_units_sold": ("units_sold", "coalesce(-abs(units_sold), -1)"),
    "non_positive_price": ("price", "coalesce(-abs(price), -1)"),
    "future_event_date": ("event_date", "date_add(run_day, 45)"),
}
DUPLICATE_FAULT = "duplicate_logical_key_row"


def run_fault_injection(
    clean: DataFrame,
    masters: TableProvider,
    output_dir: str,
    run_day: date,
    rate: float,
    seed: int,
) -> DataFrame:
    """Corrupt a fraction `rate` of curated rows, write all rows to CSV and validate that file.

    Writes the CSV, the count per issue and the quarantined rows to `output_dir`. Returns each
    corrupted or duplicated row under its original key, with an empty `failure_reason` if it passed
    validation. The result is deterministic for a given input and `seed`.
    """
    if not 0 <= rate <= MAX_RATE:
        raise ValueError(f"The rate must lie between 0 and {MAX_RATE}.")
    spark = clean.sparkSession
    csv_path = child(output_dir, "inventory_with_faults.csv")
    inventory = materialize(clean.select(*INVENTORY.columns))
    corrupted = _inject_faults(inventory, run_day, rate, seed)
    write_csv(corrupted, csv_path)

    # Detect skewed keys in the DataFrame that was written, to avoid parsing the CSV again.
    delivered = cast_to_schema(read_csv(spark, csv_path, INVENTORY), INVENTORY)
    checked = validation.check(delivered, INVENTORY, masters, probe=corrupted)
    flagged = materialize(checked.filter(f"{validation.FAILED} OR issue IS NOT NULL"))
    quarantined = quarantine_rows(flagged, INVENTORY, Run(f"drill-{run_day}"))
    quarantined.write.parquet(child(output_dir, "caught_rows"), mode="overwrite")
    faulty = validation.with_failure_reason(
        flagged.filter("issue IS NOT NULL"), INVENTORY
    )
    faulty.groupBy("issue").count().write.json(
        child(output_dir, "issue_counts.json"), mode="overwrite"
    )
    key_exprs = (
        f"{INVENTORY.columns[name]}(original_{name}) AS {name}"
        for name in INVENTORY.key
    )
    return faulty.selectExpr(
        "issue", "bigint(draw_no) AS draw_no", *key_exprs, "failure_reason"
    )


def _inject_faults(
    clean: DataFrame, run_day: date, rate: float, seed: int
) -> DataFrame:
    """Corrupt and duplicate sampled rows, tagging them with `issue`, `draw_no` and original key."""
    row_count = clean.count()
    num_faults = int(row_count * rate)
    rows_per_type = max(num_faults // len(FAULT_TYPES), 1)
    num_corrupted = min(rows_per_type * len(FAULT_TYPES), row_count)

    keyed = clean.withColumns({f"original_{name}": col(name) for name in INVENTORY.key})
    numbered = _with_random_row_number(
        keyed, num_corrupted, row_count, f"spoil {seed}"
    ).selectExpr(
        "*",
        f"get(array{tuple(FAULT_TYPES)}, int((number - 1) div {rows_per_type})) AS issue",
        f"if(issue IS NULL, NULL, (number - 1) % {rows_per_type} + 1) AS draw_no",
        f"DATE'{run_day}' AS run_day",
    )
    fault_exprs = {
        column: expr(f"if(issue = '{issue}', {value}, {column})")
        for issue, (column, value) in FAULT_TYPES.items()
    }
    corrupted = numbered.withColumns(fault_exprs).drop("number", "run_day")

    num_duplicates = max(num_faults - num_corrupted, 1)
    candidates = _with_random_row_number(
        corrupted, num_duplicates, row_count, f"copy {seed}"
    )
    tags = {"issue": lit(DUPLICATE_FAULT), "draw_no": col("number")}
    duplicates = (
        candidates.filter(f"number <= {num_duplicates}")
        .withColumns(tags)
        .drop("number")
    )
    original_keys = (f"original_{name}" for name in INVENTORY.key)
    keys_if_faulty = {
        name: expr(f"if(issue IS NULL, NULL, {name})") for name in original_keys
    }
    return corrupted.withColumns(keys_if_faulty).unionByName(duplicates)


def _with_random_row_number(
    df: DataFrame, sample_size: int, row_count: int, seed: str
) -> DataFrame:
    """Number rows from 1 in random order, leaving `number` null well beyond `sample_size`."""
    key_hash = xxhash64(lit(seed), *(f"original_{name}" for name in INVENTORY.key))
    is_sampled = key_hash / 2.0**64 + 0.5 <= (2 * sample_size + 100) / max(row_count, 1)
    sampled = with_row_number(materialize(df.filter(is_sampled)), [key_hash], "number")
    return sampled.unionByName(df.filter(~is_sampled), allowMissingColumns=True)
