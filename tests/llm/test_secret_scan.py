"""Tests for secret scanning against reference regexes, and for ownership-based classification.

All credentials in this file are fake test values.
"""

import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, inline, lit

from stockwarden.llm import queries
from stockwarden.llm.secret_scan import scan_secrets
from tests.helpers import values
from tests.llm import corpora

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
]
REFERENCE_SECRET_RULES += [("hex", "[0-9a-f]+", 0, 32)]

# Fake tokens in a vendor's format.
OWN, COPIED, FORKED = (
    f"ghp_{prefix}Zq7Lm2Xv9Rt4Kd8Wn1Bs" for prefix in ("a1", "b2", "c3")
)


def reference_base_scan(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_SECRET_RULES
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_base_spans_match_reference_regexes(spark, sample_feeds, tmp_path):
    # Fake credentials covering the boundary cases of each pattern.
    edge_cases = [
        '\U0001f600 é PassWord\' : "12345678" token=1234567 APIKEY=abcdefgh',
        "to\u212aen=abcdefgh \u017fecret=abcdefgh token=secret: abcdefghi token=\tabcdefghi",
        f"AKIA{'A' * 11} AKIA{'B' * 12} xAKIAAKIA12345678",
        f"{'a' * 31} {'0' * 32} G{'f' * 64}G secret={'1' * 40}",
    ]
    texts = [*edge_cases, None, *corpora.read_column_by_doc_id(sample_feeds).values()]
    table = pa.table(
        {"doc_id": range(len(texts)), "text": texts, "source": ["s"] * len(texts)}
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    actual = {
        row[0]: row[1:5] for row in queries.secret_scan(spark, str(tmp_path)).collect()
    }
    assert actual == {
        doc_id: reference_base_scan(text) for doc_id, text in enumerate(texts)
    }


def test_ownership_distinguishes_live_credentials_from_examples(large_scale_spark):
    # (text, owner, repository) tuples; all values are fake.
    occurrences = [
        *((OWN, "ann", f"repo{i}") for i in range(500)),
        *((COPIED, owner, "tutorial") for owner in ("ann", "bo", None)),
        *((FORKED, "ann" if i else "bo", f"repo{i}") for i in range(21)),
        ("ghp_" + "x" * 30, "bo", "docs"),
        ("password = changeme", "bo", "docs"),
        ("password = changeme", "bo", "docs"),
        ("postgres://app:k9Zr2Lq8Vx@db.example", "bo", "app"),
    ]
    texts, owners, repositories = zip(*occurrences, strict=True)
    docs = corpora.create_documents_df(
        large_scale_spark, list(enumerate(texts)), who=owners, repo=repositories
    )
    findings_df = scan_secrets(docs, col("who"), col("repo")).select(inline("findings"))
    columns = ["kind", "owners", "repositories", "verdict", "reported"]
    assert values(findings_df.groupBy(*columns).count(), *columns, "count") == [
        ("assign", 1, 1, "placeholder", True, 2),
        ("url", 1, 1, "live", True, 1),
        ("vendor", 1, 1, "placeholder", False, 1),
        ("vendor", 1, 500, "live", True, 500),
        ("vendor", 2, 21, "example", False, 21),
        ("vendor", 3, 3, "example", False, 3),
    ]


def test_findings_are_reported_per_row_for_edge_cases(spark):
    rows = [
        *corpora.edge_case_documents(),
        (None, OWN),
        (9, OWN),
        (9, OWN),
        (9, f"{OWN} " * 3000),
    ]
    result_df = scan_secrets(
        corpora.create_documents_df(spark, rows), lit(None), col("doc_id")
    )
    assert values(result_df, "size(findings)") == [0] * (len(rows) - 4) + [
        1,
        1,
        1,
        3000,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_secrets(
            corpora.create_documents_df(spark, []), lit("o"), lit("r")
        ).collect()
        == []
    )
