"""Builders for small raw test feeds. All values, including the invalid ones, are synthetic."""

import csv
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stockwarden.sources import schemas

FEED_COLUMNS = {
    **{table.name: table.feed_columns for table in schemas.FACTS + schemas.MASTERS},
    "inventory_resend": schemas.INVENTORY.feed_columns,
    "product_updates": schemas.PRODUCT_UPDATES.feed_columns,
    "export_lines": schemas.EXPORT_LINE_COLUMNS,
    "dq_rule_history": schemas.RULE_RESULT_COLUMNS,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

HEADER = (
    "Date,Store ID,Product ID,Category,Region,Inventory Level,Units Sold,Units Ordered,"
    "Demand Forecast,Price,Discount,Holiday/Promotion"
)


def write_feed(path: Path, feed_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the feed's schema."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in FEED_COLUMNS[feed_name].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_csv_feed(path: Path, table: schemas.Table, rows: list[dict]) -> Path:
    """Write rows to a single Excel-dialect CSV file with a header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(table.columns), extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return path


def write_feeds(output_dir: Path, **tables: list[dict]) -> str:
    """Write a complete raw zone, using empty tables for any omitted feeds."""
    for feed_name in FEED_COLUMNS:
        write_feed(
            output_dir / f"{feed_name}.parquet", feed_name, tables.get(feed_name, [])
        )
    return str(output_dir)


def landing_timestamp(day: str | date, hours: float = 3) -> datetime:
    """Return midnight UTC on `day`, offset by `hours`."""
    return datetime.fromisoformat(str(day)).replace(tzinfo=UTC) + timedelta(hours=hours)


def report(
    day="2024-03-01", store="S1", product="P1", stock=10, sold=2, **changes
) -> dict:
    """Build an inventory record with valid defaults and optional overrides."""
    return {
        "event_date": day,
        "store_id": store,
        "product_id": product,
        "category": "Toys",
        "region": "North",
        "inventory_on_hand": str(stock),
        "units_sold": str(sold),
        "units_ordered": "0",
        "demand_forecast": "2.5",
        "price": "4.99",
        "discount": "0",
        "promotion_flag": "no",
        "available_stock": str(stock - sold),
        "stockout_flag": str(stock <= sold),
        "landed_at": landing_timestamp("2024-03-02"),
    } | changes


def order(po_id="O1", **changes) -> dict:
    """Build a purchase order record with valid defaults and optional overrides."""
    return {
        "po_id": po_id,
        "product_id": "P1",
        "supplier_id": "V1",
        "store_id": "S1",
        "order_qty": "10",
        "order_date": "2024-03-01",
        "expected_delivery_date": "2024-03-05",
        "status": "Open",
        "landed_at": landing_timestamp("2024-03-02"),
    } | changes


def shipment(shipment_id="H1", po_id="O1", **changes) -> dict:
    """Build a shipment record with valid defaults and optional overrides."""
    return {
        "shipment_id": shipment_id,
        "po_id": po_id,
        "supplier_id": "V1",
        "store_id": "S1",
        "product_id": "P1",
        "shipped_date": "2024-03-02",
        "received_date": "2024-03-06",
        "quantity_received": "10",
        "delivery_status": "Delayed",
        "delay_days": "1",
        "landed_at": landing_timestamp("2024-03-07"),
    } | changes


def product(product_id="P1", **changes) -> dict:
    """Build a product master record with optional overrides."""
    return {
        "product_id": product_id,
        "product_name": f"Item {product_id}",
        "category": "Toys",
        "unit_price": "4.99",
        "reorder_level": "5",
        "reorder_quantity": "20",
        "supplier_id": "V1",
        "status": "Active",
    } | changes


def masters() -> dict[str, list[dict]]:
    """Build valid master tables containing stores S1 and S2, products P1 and P2, and supplier V1."""
    return {
        "stores": [{"store_id": "S1"}, {"store_id": "S2"}],
        "products": [product("P1"), product("P2")],
        "suppliers": [
            {"supplier_id": "V1", "supplier_name": "Vendor", "lead_time_days": "3"}
        ],
    }


def export_file(file_id: int, *lines: str) -> list[dict]:
    """Build the `export_lines` records for one file. The first line is the header."""
    return [
        {"file_id": file_id, "line_no": 2 * i + 5, "line": line}
        for i, line in enumerate(lines)
    ]


_EDGE_CASE_NUMBERS = (
    None,
    "",
    "  ",
    "n/a",
    "NaN",
    "-Infinity",
    "1,204",
    "-0",
    "0",
    "-3",
    " 7 ",
    "2e1",
)
_EDGE_CASE_DATES = (
    None,
    "",
    "2024-02-30",
    "0000-00-00",
    "17/03/2024",
    "20245-06-01",
    "2024-6-3",
)
_EDGE_CASE_DATES += ("2024-06-10T23:30:00", " 2024-06-11 ", "2031-01-01", "1999-12-31")
_EDGE_CASE_FLAGS = (None, "", " ", "maybe", " YES ", "y", "0")
_EDGE_CASE_STRINGS = (
    None,
    "",
    "  ",
    "\t",
    " S1",
    "s1",
    "Café",
    'a,"b"\\',
    "two\nlines",
    "\U0001f9f8",
    "～",
)
_STORES = [f"S{number}" for number in range(1, 7)]
_PRODUCTS = [f"P{number}" for number in range(1, 8)]
_SUPPLIERS = ["V1", "V2", "V3", "V4"]
_FIRST_DAY = date(2024, 4, 20)


def inject_dirty_data(
    rng: random.Random, rows: list[dict], table: schemas.Table
) -> list[dict]:
    """Inject edge-case values, null records, and exact or conflicting duplicates that may be late."""
    edge_cases = {
        "double": _EDGE_CASE_NUMBERS,
        "date": _EDGE_CASE_DATES,
        "boolean": _EDGE_CASE_FLAGS,
        "string": _EDGE_CASE_STRINGS,
    }
    duplicate_rows = [
        row
        | {
            "landed_at": row["landed_at"]
            + timedelta(days=rng.choice((0, 0, 1, 13, 40)))
        }
        for row in rng.choices(rows, k=len(rows) // 12)
    ]
    dirty_rows = [
        row
        | {
            column: rng.choice(edge_cases[dtype])
            for column, dtype in table.columns.items()
            if _is_rare_event(rng)
        }
        for row in rows + duplicate_rows
    ]
    return dirty_rows + [{"landed_at": landing_timestamp("2024-06-01")}] * 3


def _is_rare_event(rng: random.Random) -> bool:
    return rng.random() < 0.03


def _generate_reports(rng: random.Random, day_offsets: range) -> list[dict]:
    rows = []
    for offset in day_offsets:
        event_date = _FIRST_DAY + timedelta(days=offset)
        for store_id in _STORES:
            for product_id in rng.sample(_PRODUCTS, 1 if store_id == "S6" else 6):
                lag = timedelta(days=rng.choice((1, 1, 1, 1, 0, 2, 3, 7, 8, 14, 15)))
                overrides = {
                    "category": rng.choice(("Toys", "Toys", "Toys", "toys", "Food")),
                    "price": rng.choice(
                        ("2.5", "2.5", "2.675", "3.125", "12.5", "0.5", "250")
                    ),
                    "discount": rng.choice(("0", "0", "10", "25")),
                    "landed_at": landing_timestamp(
                        event_date + lag, rng.choice((0, 3, 23.99))
                    ),
                }
                stock = rng.choice((0, 2, 5, 9, 14, 60))
                sold = rng.choice((0, 0.5, 2, 5, 10, 51))
                rows.append(
                    report(
                        str(event_date), store_id, product_id, stock, sold, **overrides
                    )
                )
    return inject_dirty_data(rng, rows, schemas.INVENTORY)


def _generate_orders_and_shipments(rng: random.Random) -> tuple[list[dict], list[dict]]:
    orders, shipments = [], []
    for number in range(300):
        order_date = _FIRST_DAY + timedelta(days=rng.randrange(-40, 75))
        due_date = order_date + timedelta(days=rng.randrange(-1, 12))
        foreign_keys = {
            "store_id": rng.choice(_STORES),
            "product_id": rng.choice(_PRODUCTS),
            "supplier_id": rng.choice(_SUPPLIERS),
        }
        order_fields = {
            "order_date": str(order_date),
            "expected_delivery_date": str(due_date),
            "order_qty": "4",
        }
        status = rng.choice(
            ("Open", " delayed ", "CANCELLED", "Received", "Received", "Received")
        )
        orders.append(
            order(
                f"O{number}",
                **foreign_keys,
                **order_fields,
                status=status,
                landed_at=landing_timestamp(order_date),
            )
        )
        for _ in range(rng.randrange(4)):
            delay_days = rng.randrange(-2, 6)
            shipment_fields = {
                "shipped_date": str(order_date),
                "received_date": str(due_date + timedelta(days=delay_days)),
                "quantity_received": rng.choice(("0", "1.5", "2", "2", "4")),
                "delay_days": str(delay_days),
                "landed_at": landing_timestamp(
                    order_date, 3 + rng.choice((-720.5, -720, 24, 100, 720, 720.5))
                ),
            }
            shipments.append(
                shipment(
                    f"H{rng.randrange(2000)}",
                    f"O{number}",
                    **foreign_keys,
                    **shipment_fields,
                )
            )
    return inject_dirty_data(rng, orders, schemas.ORDERS), inject_dirty_data(
        rng, shipments, schemas.SHIPMENTS
    )


def _generate_export_lines(rng: random.Random) -> list[dict]:
    def generate_line() -> str:
        fields = [
            rng.choice(
                ("2023-07-01", "2023-7-2", '"2023-07-03"', "2023-07-04 10:00", "soon")
            ),
            rng.choice(("S1", "S2", "\tS1\xa0", "s1", '"S""3"', "\xa0")),
            rng.choice(
                ("P1", "P2", "P3", " P1 ", "P9", f"P{rng.randrange(20, 60)}", "")
            ),
            rng.choice(
                (
                    "Toys",
                    '"Games, Puzzles"',
                    "",
                    " ",
                    "x" * 6000,
                    '"' + "y," * 4000 + '"',
                )
            ),
            rng.choice(("North", "South", "north", "")),
            *(
                rng.choice(("1", "4", "30", "2.5", "-2", '"1,204"', ""))
                for _ in range(4)
            ),
            rng.choice(("1.125", "2.675", "1.135", "9.5", "NaN")),
            "0",
            rng.choice(("1", "Yes\t", "no", "")),
            "surplus",
        ]
        return ",".join(fields[: rng.choice((0, 3, 7, 12, 12, 12, 12, 13))])

    headers = (
        HEADER,
        "\N{ZERO WIDTH NO-BREAK SPACE}"
        + HEADER.upper().replace("UNITS SOLD", '"UNITS, SOLD"'),
        HEADER.replace("Category,Region", "Region,Category") + ",Promotion?",
        HEADER.replace("Holiday/Promotion", "promo,promo"),
        HEADER + ",promotion_flag,Price €",
        HEADER.replace("Region", "Région").replace("Price", ""),
        "",
    )
    files = [
        (header, *(generate_line() for _ in range(60)), header) for header in headers
    ]
    files += [(HEADER,), (HEADER, "undated,S1,P1"), (HEADER, "2023-07-09,S7,P70")]
    return [
        row
        for file_id, lines in enumerate(files)
        for row in export_file(file_id, *lines)
    ]


def _generate_rule_history(rng: random.Random) -> list[dict]:
    rows = []
    for run_index in range(60):
        run_id = "run_001" if run_index in (7, 30) else f"load {run_index % 50}/x"
        for table in rng.sample(["inventory_daily", "shipments", "stores"], 2):
            for rule in ("first_rule", "second_rule"):
                failed_count = rng.choice((0, 1, 1, 1, 2, 3, 4, 50))
                status = (
                    "SKIPPED"
                    if _is_rare_event(rng)
                    else "FAIL" if failed_count else "PASS"
                )
                timestamp = f"2024-03-{1 + run_index // 2:02}T04:10:00Z"
                values = (
                    run_id,
                    table,
                    rule,
                    "PySpark",
                    "High",
                    status,
                    failed_count,
                    timestamp,
                )
                rows.append(dict(zip(schemas.RULE_RESULT_COLUMNS, values, strict=True)))
    return rows + rows[-9:] + rng.choices(rows, k=20)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all feeds with low-cardinality keys, nulls, duplicates, ties and malformed values."""
    rng = random.Random(seed)
    orders, shipments = _generate_orders_and_shipments(rng)
    products = [
        product("P1"),
        product("P1"),
        product("P2", reorder_level="9", reorder_quantity="many", supplier_id="V2"),
        product("P2", reorder_level="10", reorder_quantity="-1", supplier_id="V2"),
        product(
            "P3", reorder_level="2.5", supplier_id="V3", product_name=' 12" a\\b,\nc '
        ),
        product("P4", reorder_level="-1", supplier_id="V4", category=""),
        product("P5", reorder_level="n/a", supplier_id=None),
        product("P6", supplier_id="V9", reorder_quantity="0"),
        *(product(blank_id) for blank_id in (None, "", "  ")),
    ]
    updates = [
        product("P1", product_name=None, landed_at=landing_timestamp("2024-07-03")),
        product("P1", product_name="Older", landed_at=landing_timestamp("2024-07-02")),
        product("P7", category="", landed_at=landing_timestamp("2024-07-02")),
        product("P7", category="Tied", landed_at=landing_timestamp("2024-07-02")),
        product(" ", landed_at=landing_timestamp("2024-07-02")),
    ]
    suppliers = [
        {"supplier_id": supplier_id, "supplier_name": name, "lead_time_days": lead_time}
        for supplier_id, name, lead_time in (
            ("V1", "One", "3.9"),
            ("V1", "One", "3.9"),
            ("V2", "Two", "1000"),
            ("V2", "", "2"),
            ("V3", None, "0"),
            ("V4", "Four", "soon"),
            (None, "Nobody", "1"),
        )
    ]
    return {
        "inventory_daily": _generate_reports(rng, range(75)),
        "inventory_resend": [
            *_generate_reports(rng, range(45, 80)),
            report("2024-04-25", price="0"),
        ],
        "purchase_orders": orders,
        "shipments": shipments,
        "products": products,
        "product_updates": updates,
        "stores": [
            {"store_id": store_id}
            for store_id in (*_STORES, "S1", "Silent", "  ", "", None)
        ],
        "suppliers": suppliers,
        "export_lines": _generate_export_lines(rng),
        "dq_rule_history": _generate_rule_history(rng),
    }
