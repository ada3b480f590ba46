"""Test that each validation rule rejects the correct rows, using hand-written expected results."""

import pytest

from stockwarden.quality import results, validation
from stockwarden.quality.rules import RULES
from stockwarden.run import FIRST_RUN
from stockwarden.sources.schemas import INVENTORY, ORDERS, SHIPMENTS
from tests.feeds import order, product, report, shipment
from tests.helpers import values

UNKNOWN_PRODUCT = "product_id_exists_in_products"
UNKNOWN_STORE = "store_id_exists_in_stores"
UNKNOWN_SUPPLIER = "supplier_id_exists_in_suppliers"
UNKNOWN_ORDER = "po_id_exists_in_purchase_orders"
DUPLICATE = "duplicate_logical_key"

INVENTORY_CASES = [
    (report("2024-03-01"), ""),
    (report("2031-01-01"), ""),
    (report("2024-03-02", stock=0, sold=0), ""),
    (report("2024-03-03", price="NaN", units_ordered="-4"), ""),
    (report("2024-03-04", inventory_on_hand="n/a", stockout_flag="yes"), ""),
    (report("2024-03-05", available_stock=None, stockout_flag=None), ""),
    (report("2024-02-30"), "event_date_not_null"),
    (report(product=""), f"product_id_not_null; {UNKNOWN_PRODUCT}"),
    (report(store="  "), f"store_id_not_null; {UNKNOWN_STORE}"),
    (report(store=" S1 "), UNKNOWN_STORE),
    (report(product="p1"), UNKNOWN_PRODUCT),
    (report("2024-03-06", stock=-3), "inventory_on_hand_non_negative"),
    (report("2024-03-07", sold=-1), "units_sold_non_negative"),
    (report("2024-03-08", price="-0"), "price_positive"),
    (
        report("2024-03-09", available_stock="8.0000001"),
        "available_stock_matches_formula",
    ),
    (
        report("2024-03-10", sold=10, stockout_flag="maybe"),
        "stockout_flag_matches_formula",
    ),
    (report("2024-03-11"), DUPLICATE),
    (report("2024-3-11 09:00", price="0"), f"price_positive; {DUPLICATE}"),
    (report(None, "S2"), f"event_date_not_null; {DUPLICATE}"),
    (report("soon", "S2"), f"event_date_not_null; {DUPLICATE}"),
]
ORDER_CASES = [
    (order("O1"), ""),
    (order("O1", order_qty="0"), "order_qty_positive"),
    (order("O2", order_date=None, order_qty="some"), ""),
    (order(" "), "po_id_not_null"),
    (
        order("O3", product_id=None, store_id="S9"),
        f"{UNKNOWN_PRODUCT}; {UNKNOWN_STORE}",
    ),
    (order("O4", supplier_id="v1"), UNKNOWN_SUPPLIER),
    (order("O5", order_date="2024-03-06"), "expected_delivery_not_before_order_date"),
]
SHIPMENT_CASES = [
    (shipment("H1", "O1"), ""),
    (shipment("H1", "O2", received_date=None, quantity_received="0"), ""),
    (shipment(None), "shipment_id_not_null"),
    (shipment("H2", "O4"), UNKNOWN_ORDER),
    (shipment("H3", None, supplier_id="V9"), f"{UNKNOWN_ORDER}; {UNKNOWN_SUPPLIER}"),
    (
        shipment("H4", store_id="S9", product_id="P9"),
        f"{UNKNOWN_PRODUCT}; {UNKNOWN_STORE}",
    ),
    (
        shipment("H5", received_date="2024-03-01"),
        "received_date_not_before_shipped_date",
    ),
    (shipment("H6", quantity_received="-1"), "quantity_received_non_negative"),
]

# Map each table to its test cases and an unvalidated column used to store the case index.
CASES = {
    INVENTORY: (INVENTORY_CASES, "region"),
    ORDERS: (ORDER_CASES, "status"),
    SHIPMENTS: (SHIPMENT_CASES, "delivery_status"),
}
parametrize_tables = pytest.mark.parametrize(
    "table", CASES, ids=lambda table: table.name
)


@pytest.fixture
def delivery(deliver):
    fact_rows = {
        table.name: [
            row | {index_col: str(index)} for index, (row, _reason) in enumerate(cases)
        ]
        for table, (cases, index_col) in CASES.items()
    }
    return deliver(**fact_rows, products=[product("P1"), product("P1"), product(None)])


@parametrize_tables
def test_cases_cover_every_rule(table):
    covered_rules = {
        name for _row, reason in CASES[table][0] for name in reason.split("; ") if name
    }
    assert covered_rules == {rule.name for rule in RULES[table]}


@parametrize_tables
def test_failure_reason_lists_all_failures_in_rule_order(delivery, table):
    cases, index_col = CASES[table]
    validated_df = validation.with_failure_reason(delivery.checked(table), table)
    expected = [(index, reason) for index, (_row, reason) in enumerate(cases)]
    assert values(validated_df, f"int({index_col})", "failure_reason") == expected


@parametrize_tables
def test_curated_table_contains_exactly_the_valid_rows(delivery, table):
    cases, index_col = CASES[table]
    valid_indices = [index for index, (_row, reason) in enumerate(cases) if not reason]
    assert values(delivery.curated(table), f"int({index_col})") == valid_indices


def test_rule_results_count_row_under_every_failed_rule(delivery):
    results_df = results.rule_results(
        results.reason_counts(delivery.checked), FIRST_RUN
    )
    expected = [
        (
            table.name,
            rule.name,
            sum(rule.name in reason.split("; ") for _row, reason in cases),
        )
        for table, (cases, _index_col) in CASES.items()
        for rule in RULES[table]
    ]
    assert values(results_df, "table_name", "rule_name", "failed_row_count") == sorted(
        expected
    )
