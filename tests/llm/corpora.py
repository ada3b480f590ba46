"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
import string
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockwarden.crosscheck import build_crosscheck_sql

Document = tuple[int | None, str | None]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "document",
    "rank",
    "kept",
    "lines",
    "words",
    "lane",
    "_salt",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int = 60, vocab_size: int = 3000) -> str:
    """Generate reproducible random text made of alphabetic pseudo-words."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(n_words))
    return " ".join(word_ids).translate(str.maketrans(string.digits, "etaoinshrd"))


def edge_case_documents() -> list[Document]:
    """Return null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "\n".join(generate_text(seed, 50) for seed in range(1000, 2000))),
        (None, generate_text(5)),
        (None, None),
        (6, generate_text(6)),
        (6, generate_text(6)),
        (7, generate_text(7)),
        (7, generate_text(70)),
        (-8, "ÄRGER İstanbul \u212a \U0001f600 a\u00a0b \x00 \x1c \x85 e\u0301\r\nZ"),
        (2**62, "one"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Sequence[Document], **string_columns: Sequence
) -> DataFrame:
    """Create a documents DataFrame with `string_columns` and extra columns to test name collisions."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in string_columns.items()
        },
    }
    extra_columns = (lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return spark.createDataFrame(pa.table(columns)).select("*", *extra_columns)


def create_labels_df(
    spark: SparkSession, labels: Sequence[tuple[int | None, int | None]]
) -> DataFrame:
    columns = [pa.array([row[i] for row in labels], pa.int64()) for i in (0, 1)]
    return spark.createDataFrame(pa.table(columns, ["doc_id", "quality"]))


def read_column_by_doc_id(
    folder: str, table_name: str = "documents", column: str = "text"
) -> dict:
    """Read one column of a Parquet table into a dictionary keyed by `doc_id`."""
    table = pq.read_table(Path(folder, f"{table_name}.parquet"))
    return dict(
        zip(table["doc_id"].to_pylist(), table[column].to_pylist(), strict=True)
    )


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    extra_columns_df = result_df.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )
    assert {tuple(row) for row in extra_columns_df.collect()} == {
        CONFLICTING_COLUMN_NAMES
    }


def assert_matches_crosscheck(
    result_df: DataFrame, folder: str, query_name: str
) -> None:
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        expected = conn.sql(build_crosscheck_sql(query_name))
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
