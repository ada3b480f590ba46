"""Preparation job: convert point-of-sale exports into the CSV input files for the load."""

from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stockwarden.actions import run_concurrently
from stockwarden.operators.rows import combine_single_rows
from stockwarden.operators.skew import skew_aware_join
from stockwarden.plans.load import run_load
from stockwarden.preparation import dimensions, exports
from stockwarden.preparation.orders import generate_purchase_orders
from stockwarden.quality import preflight
from stockwarden.quality.delivery import Delivery
from stockwarden.quality.preflight import ForeignKey
from stockwarden.run import Run
from stockwarden.sources.csv_files import write_csv
from stockwarden.sources.files import child, qualify_path
from stockwarden.sources.lake import Lake
from stockwarden.sources.masters import reorder_terms
from stockwarden.sources.schemas import (
    INVENTORY,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    STORES,
    SUPPLIERS,
    Table,
    TableProvider,
)
from stockwarden.sources.scratch import materialize, temporary_folder

# Products, and therefore their orders, may have no supplier here; the load quarantines such orders.
_FOREIGN_KEYS = (
    ForeignKey(STORES, "store_id", INVENTORY),
    ForeignKey(PRODUCTS, "product_id", INVENTORY),
    ForeignKey(PRODUCTS, "supplier_id", SUPPLIERS),
    ForeignKey(ORDERS, "store_id", STORES, required=True),
    ForeignKey(ORDERS, "product_id", PRODUCTS, required=True),
    ForeignKey(ORDERS, "supplier_id", SUPPLIERS),
)


def prepare_sources(
    lines: DataFrame, products: DataFrame, suppliers: DataFrame, output_dir: str
) -> DataFrame:
    """Derive inventory, stores, products and orders from export lines, and write them as CSV.

    `products` and `suppliers` are the master tables that map products to suppliers. Invalid files
    are listed in `rejected_files.csv`. Returns the summary row written to `summary.json`.
    """
    spark = lines.sparkSession
    _require_no_source_overwrite(products, child(output_dir, f"{PRODUCTS.name}.csv"))
    with temporary_folder(spark, "prepare") as temp_dir:

        def materialize_all(**tables: DataFrame) -> list[DataFrame]:
            steps = [
                partial(materialize, df, child(temp_dir, name))
                for name, df in tables.items()
            ]
            return run_concurrently(spark, steps)

        layouts = exports.read_layouts(lines)
        (parsed,) = materialize_all(lines=exports.parse_lines(lines, layouts))
        inventory = exports.normalize(parsed)
        rejected, stores, enriched_products = materialize_all(
            rejected=_rejected_files(parsed, layouts),
            stores=dimensions.derive_stores(inventory),
            products=_with_supplier(
                dimensions.derive_products(inventory), products, suppliers
            ),
        )
        (orders,) = materialize_all(
            orders=generate_purchase_orders(inventory, enriched_products, suppliers)
        )

        prepared = {
            INVENTORY: inventory,
            STORES: stores,
            PRODUCTS: enriched_products,
            SUPPLIERS: suppliers,
            ORDERS: orders.withColumn("status", lit("Open")),
        }
        require_integrity(prepared)
        _write_tables(prepared, rejected, output_dir)
        return _write_summary(prepared, rejected, child(output_dir, "summary.json"))


def prepare_and_load(
    lines: DataFrame, masters: TableProvider, staging_dir: str, lake: Lake, run: Run
) -> None:
    """Stage export lines as CSV and load those files. Loads nothing if an integrity check fails."""
    prepare_sources(lines, masters(PRODUCTS), masters(SUPPLIERS), staging_dir)
    run_load(Delivery.from_csv(lake.spark, staging_dir), lake, run)


def require_integrity(tables: dict[Table, DataFrame]) -> None:
    """Raise `IntegrityError` if a uniqueness, foreign key or quantity check fails."""
    quantity_rules = [
        (table, rule) for table, rule in preflight.QUANTITY_RULES if table in tables
    ]
    preflight.require_passed(
        preflight.check_unique_ids(tables.get, (STORES, PRODUCTS, ORDERS)),
        preflight.check_foreign_keys(tables.get, _FOREIGN_KEYS),
        preflight.check_quantities(tables.get, quantity_rules),
    )


def _require_no_source_overwrite(master: DataFrame, path: str) -> None:
    target = urlsplit(qualify_path(master.sparkSession, path))
    for source in map(urlsplit, master.inputFiles()):
        if source.netloc == target.netloc and unquote(source.path).startswith(
            target.path
        ):
            raise ValueError(f"The output would replace its own input, {path}.")


def _rejected_files(parsed: DataFrame, layouts: DataFrame) -> DataFrame:
    rejected = exports.check_files(parsed, layouts).filter("status <> 'ok'")
    if "file_path" not in layouts.columns:
        return rejected
    return rejected.join(layouts.select("file_id", "file_path"), "file_id")


def _with_supplier(
    derived: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Add each derived product's `supplier_id` from the product master, if that supplier exists."""
    mapping = reorder_terms(products).select("product_id", "supplier_id")
    valid_mapping = skew_aware_join(
        mapping, suppliers.select("supplier_id").distinct(), SUPPLIERS.key, "left_semi"
    )
    return derived.join(valid_mapping, "product_id", "left")


def _to_csv_layout(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's CSV columns in order, filling missing columns with nulls."""
    present = set(df.columns)
    fields = [
        name if name in present else f"string(NULL) AS {name}" for name in table.columns
    ]
    return df.selectExpr(*fields)


def _write_tables(
    tables: dict[Table, DataFrame], rejected: DataFrame, output_dir: str
) -> None:
    spark = rejected.sparkSession
    writes = [
        partial(
            write_csv, _to_csv_layout(df, table), child(output_dir, f"{table.name}.csv")
        )
        for table, df in tables.items()
    ]
    writes.append(partial(write_csv, rejected, child(output_dir, "rejected_files.csv")))
    # The load requires a shipments file, so write an empty one unless it already exists.
    empty_shipments = _to_csv_layout(spark.range(0), SHIPMENTS)
    writes.append(
        partial(
            write_csv,
            empty_shipments,
            child(output_dir, "shipments.csv"),
            mode="ignore",
        )
    )
    run_concurrently(spark, writes)


def _write_summary(
    tables: dict[Table, DataFrame], rejected: DataFrame, path: str
) -> DataFrame:
    def count_duplicates(table: Table) -> DataFrame:
        (key,) = table.key
        count_sql = f"count(*) - count(DISTINCT {key})"
        return tables[table].selectExpr(f"{count_sql} AS duplicate_{key}_count")

    summary = combine_single_rows(
        rejected.selectExpr("count(*) AS rejected_files"),
        tables[INVENTORY].selectExpr("count(*) AS clean_row_count"),
        *(
            tables[table].selectExpr(f"count(*) AS number_of_{table.name}")
            for table in (STORES, PRODUCTS, ORDERS)
        ),
        count_duplicates(STORES),
        count_duplicates(PRODUCTS),
        tables[INVENTORY].selectExpr("min(event_date) AS earliest_event_date"),
    )
    summary.write.json(path, mode="overwrite", ignoreNullFields=False)
    return summary.sparkSession.read.schema(summary.schema).json(path)
