"""Synthetic retail data with known parameters, used to test whether models recover them."""

import random
from datetime import date, timedelta

import numpy as np

from stockwarden.sources.schemas import INVENTORY, ORDERS, SHIPMENTS
from tests.feeds import (
    landing_timestamp,
    order,
    product,
    report,
    shipment,
    inject_dirty_data,
)

STORES = ("S1", "S2", "S3")
DAILY_DEMAND = {f"P{i}": 1.0 + i for i in range(25)}
LATE_PROBABILITY = {"V1": 0.05, "V2": 0.2, "V3": 0.6, "V4": 0.9}
DAYS = [date(2024, 3, 1) + timedelta(days=offset) for offset in range(122)]


def _generate_inventory_series(
    rng: np.random.Generator, store_id: str, product_id: str
) -> list[dict]:
    """Simulate daily inventory with weekend and discount sales uplift, restocking only on stockout."""
    rows, stock = [], 0
    for day in DAYS:
        stock = stock or int(DAILY_DEMAND[product_id] * rng.uniform(10, 30))
        discount = int(rng.choice((0, 0, 0, 30)))
        mean_demand = (
            DAILY_DEMAND[product_id]
            * (1.5 if day.weekday() >= 5 else 1)
            * np.exp(discount / 50)
        )
        units_sold = min(int(rng.poisson(mean_demand)), stock)
        overrides = {
            "discount": str(discount),
            "demand_forecast": f"{DAILY_DEMAND[product_id] * rng.lognormal(0.3, 0.3):.1f}",
            "landed_at": landing_timestamp(day, 27),
        }
        rows.append(
            report(str(day), store_id, product_id, stock, units_sold, **overrides)
        )
        stock -= units_sold
    return rows


def _generate_orders_and_shipments(rng: random.Random) -> tuple[list[dict], list[dict]]:
    orders, shipments = [], []
    for i in range(1500):
        supplier_id = rng.choice(list(LATE_PROBABILITY))
        order_date = rng.choice(DAYS)
        due_date = order_date + timedelta(days=5)
        received_date = due_date + timedelta(
            days=2 if rng.random() < LATE_PROBABILITY[supplier_id] else 0
        )
        order_fields = {
            "order_date": str(order_date),
            "expected_delivery_date": str(due_date),
        }
        shipment_fields = {
            "shipped_date": str(order_date),
            "received_date": str(received_date),
        }
        orders.append(order(f"O{i}", supplier_id=supplier_id, **order_fields))
        shipments.append(
            shipment(f"H{i}", f"O{i}", supplier_id=supplier_id, **shipment_fields)
        )
    return orders, shipments


def generate_retail_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate four months of retail feeds, including dirty values and resent rows."""
    np_rng = np.random.default_rng(seed)
    rng = random.Random(seed)
    series_keys = [
        (store_id, product_id) for store_id in STORES for product_id in DAILY_DEMAND
    ]
    reports = [
        row for key in series_keys for row in _generate_inventory_series(np_rng, *key)
    ]
    new_product_report = report(
        "2024-06-20", "S1", "New", demand_forecast=None, price=None, discount=None
    )
    orders, shipments = _generate_orders_and_shipments(rng)
    return {
        "inventory_daily": [
            *inject_dirty_data(rng, reports, INVENTORY),
            new_product_report,
        ],
        "purchase_orders": inject_dirty_data(rng, orders, ORDERS),
        "shipments": inject_dirty_data(rng, shipments, SHIPMENTS),
        "stores": [{"store_id": store_id} for store_id in STORES],
        "products": [product(product_id) for product_id in (*DAILY_DEMAND, "New")],
        "suppliers": [{"supplier_id": supplier_id} for supplier_id in LATE_PROBABILITY],
    }
