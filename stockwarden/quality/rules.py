"""Validation rules that determine whether a fact row is curated or quarantined.

To add a rule, add it to its table's list: validation, failure reasons, rule results and the
streaming jobs all use these definitions. Failure reasons name the rules in the order listed.
"""

from dataclasses import dataclass

from stockwarden.functions.parsing import is_blank
from stockwarden.sources.schemas import (
    INVENTORY,
    ORDERS,
    STORE_PRODUCT_KEY,
    PRODUCTS,
    SHIPMENTS,
    STORES,
    SUPPLIERS,
    Table,
)

CRITICAL = "Critical"
HIGH = "High"
MEDIUM = "Medium"


@dataclass(frozen=True)
class Rule:
    """Base class for rules, holding the name and severity reported in results."""

    name: str
    severity: str


@dataclass(frozen=True)
class RowRule(Rule):
    """Fails a row if the SQL condition is true. The row passes if it evaluates to null."""

    fails_if: str


@dataclass(frozen=True)
class ParentRule(Rule):
    """Fails a row whose foreign key has no exact match in the parent table."""

    parent: Table


@dataclass(frozen=True)
class UniqueKeyRule(Rule):
    """Fails all rows with a duplicate key. Passing rows are clustered by `cluster_by`."""

    cluster_by: tuple[str, ...]


DUPLICATE_KEY = UniqueKeyRule(
    "duplicate_logical_key", HIGH, cluster_by=STORE_PRODUCT_KEY
)
KNOWN_PRODUCT = ParentRule("product_id_exists_in_products", CRITICAL, PRODUCTS)
KNOWN_STORE = ParentRule("store_id_exists_in_stores", CRITICAL, STORES)
KNOWN_SUPPLIER = ParentRule("supplier_id_exists_in_suppliers", CRITICAL, SUPPLIERS)
KNOWN_ORDER = ParentRule("po_id_exists_in_purchase_orders", CRITICAL, ORDERS)

# These rule names and severities are persisted in failure reasons and rule results.
RULES: dict[Table, tuple[Rule, ...]] = {
    INVENTORY: (
        RowRule("event_date_not_null", CRITICAL, "event_date IS NULL"),
        RowRule("product_id_not_null", CRITICAL, is_blank("product_id")),
        RowRule("store_id_not_null", CRITICAL, is_blank("store_id")),
        RowRule("inventory_on_hand_non_negative", CRITICAL, "inventory_on_hand < 0"),
        RowRule("units_sold_non_negative", MEDIUM, "units_sold < 0"),
        RowRule("price_positive", CRITICAL, "price <= 0"),
        DUPLICATE_KEY,
        RowRule(
            "available_stock_matches_formula",
            HIGH,
            "available_stock <> inventory_on_hand - units_sold",
        ),
        RowRule(
            "stockout_flag_matches_formula",
            HIGH,
            "stockout_flag <> (inventory_on_hand - units_sold <= 0)",
        ),
        KNOWN_PRODUCT,
        KNOWN_STORE,
    ),
    ORDERS: (
        RowRule("po_id_not_null", CRITICAL, is_blank("po_id")),
        KNOWN_PRODUCT,
        KNOWN_STORE,
        KNOWN_SUPPLIER,
        RowRule(
            "expected_delivery_not_before_order_date",
            HIGH,
            "expected_delivery_date < order_date",
        ),
        RowRule("order_qty_positive", MEDIUM, "order_qty <= 0"),
    ),
    SHIPMENTS: (
        RowRule("shipment_id_not_null", CRITICAL, is_blank("shipment_id")),
        KNOWN_ORDER,
        KNOWN_SUPPLIER,
        KNOWN_PRODUCT,
        KNOWN_STORE,
        RowRule(
            "received_date_not_before_shipped_date",
            HIGH,
            "received_date < shipped_date",
        ),
        RowRule("quantity_received_non_negative", MEDIUM, "quantity_received < 0"),
    ),
}
