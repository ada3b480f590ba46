"""Schemas, keys and partition columns for every table. Schemas are never inferred."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

Columns = dict[str, str]


def to_ddl(columns: Columns) -> str:
    """Convert a mapping of column names to Spark types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def _string_columns(*names: str) -> Columns:
    return dict.fromkeys(names, "string")


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a source table whose columns arrive as strings.

    `columns` gives the types after staging; master table columns remain strings. Fact tables are
    partitioned by `month_columns`, the year and month of the `dated_by` column.
    """

    name: str
    columns: Columns
    key: tuple[str, ...]
    dated_by: str | None = None
    month_columns: tuple[str, ...] = ()
    has_landing_time: bool = False

    @property
    def text_columns(self) -> Columns:
        """The schema of the table's CSV files."""
        return _string_columns(*self.columns)

    @property
    def feed_columns(self) -> Columns:
        """The table's schema in the raw zone."""
        return self.text_columns | self._landing_column

    @property
    def typed_columns(self) -> Columns:
        """The table's schema after staging."""
        return self.columns | self._landing_column

    @property
    def _landing_column(self) -> Columns:
        return {"landed_at": "timestamp"} if self.has_landing_time else {}


# Returns the DataFrame for a given table, e.g. `Delivery.typed` or `CuratedTables.rows`.
TableProvider = Callable[[Table], DataFrame]

INVENTORY = Table(
    "inventory_daily",
    {
        "event_date": "date",
        "store_id": "string",
        "product_id": "string",
        "category": "string",
        "region": "string",
        "inventory_on_hand": "double",
        "units_sold": "double",
        "units_ordered": "double",
        "demand_forecast": "double",
        "price": "double",
        "discount": "double",
        "promotion_flag": "boolean",
        "available_stock": "double",
        "stockout_flag": "boolean",
    },
    key=("event_date", "store_id", "product_id"),
    dated_by="event_date",
    month_columns=("year", "month"),
    has_landing_time=True,
)

ORDERS = Table(
    "purchase_orders",
    {
        "po_id": "string",
        "product_id": "string",
        "supplier_id": "string",
        "store_id": "string",
        "order_qty": "double",
        "order_date": "date",
        "expected_delivery_date": "date",
        "status": "string",
    },
    key=("po_id",),
    dated_by="order_date",
    month_columns=("order_year", "order_month"),
    has_landing_time=True,
)

SHIPMENTS = Table(
    "shipments",
    {
        "shipment_id": "string",
        "po_id": "string",
        "supplier_id": "string",
        "store_id": "string",
        "product_id": "string",
        "shipped_date": "date",
        "received_date": "date",
        "quantity_received": "double",
        "delivery_status": "string",
        "delay_days": "double",
    },
    key=("shipment_id",),
    dated_by="received_date",
    month_columns=("received_year", "received_month"),
    has_landing_time=True,
)

STORES = Table(
    "stores",
    _string_columns("store_id", "store_name", "region", "store_type", "opened_date"),
    key=("store_id",),
)

PRODUCTS = Table(
    "products",
    _string_columns(
        "product_id",
        "product_name",
        "category",
        "unit_price",
        "reorder_level",
        "reorder_quantity",
        "supplier_id",
        "status",
    ),
    key=("product_id",),
)

SUPPLIERS = Table(
    "suppliers",
    _string_columns(
        "supplier_id", "supplier_name", "lead_time_days", "reliability_score", "region"
    ),
    key=("supplier_id",),
)

PRODUCT_UPDATES = Table(
    "product_updates", PRODUCTS.columns, PRODUCTS.key, has_landing_time=True
)

# Listed in load order: shipments are validated against the orders that passed validation.
FACTS = (INVENTORY, ORDERS, SHIPMENTS)
MASTERS = (STORES, PRODUCTS, SUPPLIERS)

# Identifies a product in a store. Curated inventory has at most one row per key and calendar day,
# which bounds the size of every window partition and list built on this key.
STORE_PRODUCT_KEY = ("store_id", "product_id")

# Loads add the audit columns to every fact row, plus the quarantine columns to quarantined rows.
AUDIT_COLUMNS = {
    "ingest_run_id": "string",
    "processed_at": "timestamp",
    "failure_reason": "string",
}
QUARANTINE_COLUMNS = {"table_name": "string", "failed_at": "string"}

EXPORT_LINE_COLUMNS = {"file_id": "bigint", "line_no": "bigint", "line": "string"}

RULE_RESULT_COLUMNS = {
    "ingest_run_id": "string",
    "table_name": "string",
    "rule_name": "string",
    "engine": "string",
    "severity": "string",
    "status": "string",
    "failed_row_count": "bigint",
    "checked_at": "string",
}

TABLE_SCORE_COLUMNS = {
    "ingest_run_id": "string",
    "table_name": "string",
    "total_rules": "bigint",
    "passed_rules": "bigint",
    "failed_rules": "bigint",
    "quality_score": "double",
    "checked_at": "string",
}
