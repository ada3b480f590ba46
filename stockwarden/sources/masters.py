"""Master data deduplicated to one typed row per id, to prevent join fan-out.

Master tables are stored as delivered. For duplicate ids, the row that sorts highest is kept.
"""

from pyspark.sql import DataFrame

from stockwarden.functions.parsing import as_number
from stockwarden.operators.rows import max_row_per_key
from stockwarden.sources.schemas import PRODUCTS, SUPPLIERS


def _numeric_cast_exprs(*names: str) -> list[str]:
    return [f"{as_number(name)} AS {name}" for name in names]


def reorder_terms(products: DataFrame) -> DataFrame:
    """Return each product's supplier, reorder level and reorder quantity."""
    cast_exprs = _numeric_cast_exprs("reorder_level", "reorder_quantity")
    return max_row_per_key(products, PRODUCTS.key).selectExpr(
        "product_id", "supplier_id", *cast_exprs
    )


def supplier_terms(suppliers: DataFrame) -> DataFrame:
    """Return each supplier's stated lead time and reliability score."""
    cast_exprs = _numeric_cast_exprs("lead_time_days", "reliability_score")
    return max_row_per_key(suppliers, SUPPLIERS.key).selectExpr(
        "supplier_id", *cast_exprs
    )
