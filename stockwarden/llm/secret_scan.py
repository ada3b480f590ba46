"""Secret scanning that uses corpus-wide frequency to filter false positives.

Regex matches are only candidates. A real credential belongs to one owner, however often that owner
reuses it, while an example key from a tutorial appears under many. Candidates are therefore hashed,
and distinct owners and repositories are counted per hash across the corpus. The scanning task emits
hashes and offsets, never the raw values.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    expr,
    inline,
    monotonically_increasing_id,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stockwarden.llm.documents import texts
from stockwarden.operators.skew import skew_aware_join
from stockwarden.sources.scratch import materialize

MAX_OWNERS = 2
MAX_REPOSITORIES = 20
MIN_BITS_PER_CHARACTER = 2.5


@dataclass(frozen=True)
class SecretPattern:
    """A secret detection regex that must behave the same in Python and RE2.

    The value is the last capture group, or the whole match if there are no groups. Values shorter
    than `min_length` are dropped. Matches of a `base` pattern are always reported; other matches
    are reported only when classified as live.
    """

    name: str
    pattern: str
    min_length: int = 0
    base: bool = False


def _case_insensitive_pattern(*words: str) -> str:
    """Build an ASCII case-insensitive alternation. `(?i)` would also match the Kelvin sign as K."""
    return re.sub(
        "[a-z]", lambda match: f"[{match[0].upper()}{match[0]}]", "|".join(words)
    )


_SECRET_KEYWORD_PATTERN = _case_insensitive_pattern(
    "password", "passwd", "secret", "token", "api_?key"
)

# Three base credential patterns, followed by publicly documented token formats.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        rf"""(?:{_SECRET_KEYWORD_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        base=True,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}", base=True),
    SecretPattern("hex", r"[0-9a-f]{32,}", base=True),
    SecretPattern(
        "vendor",
        r"\b(?:gh[oprsu]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)([A-Za-z0-9_-]{20,})",
    ),
    SecretPattern("bearer", r"\bBearer +([A-Za-z0-9+/_.~=-]{20,})"),
    SecretPattern(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.([A-Za-z0-9_-]{16,})"
    ),
    SecretPattern("url", r"://[A-Za-z0-9_.%+-]+:([A-Za-z0-9_.%+!$*=~-]{8,})@"),
    SecretPattern(
        "pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\r\n ]{64,})-----END"
    ),
)

_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|placeholder|change_?me|redacted|your[_-]|xxxx"
)

_CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "kind_order": pa.int32(),
        "kind": pa.string(),
        "end": pa.int64(),
        "base": pa.bool_(),
        "value_hash": pa.binary(),
        "looks_random": pa.bool_(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "owner": pa.string(),
        "repository": pa.string(),
        "candidates": pa.list_(_CANDIDATE_TYPE),
    }
)


def scan_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    max_owners: int = MAX_OWNERS,
    max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """Return each row's `doc_id` and `findings`, sorted by start offset, then `patterns` order.

    A finding contains its `kind`, the `start` and exclusive `end` of the match in code points, the
    `value_hash` with its `owners` and `repositories` counts, a `verdict`, and `reported`. The
    verdict is `example` for a value with more than `max_owners` owners, or with multiple owners and
    more than `max_repositories` repositories. Otherwise it is `live` if the value looks random and
    `placeholder` if not.

    Null and empty texts have no findings. Null counts as one owner, and as one repository per
    owner. Rows with null or duplicate ids each get their own findings. Empty input produces empty
    output.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = pa.array(
                _find_candidates(batch["text"], patterns), pa.list_(_CANDIDATE_TYPE)
            )
            yield batch.drop_columns("text").append_column("candidates", candidates)

    texts_df = texts(
        docs,
        owner.cast("string").alias("owner"),
        repository.cast("string").alias("repository"),
    )
    matches_df = texts_df.mapInArrow(scan_batches, from_arrow_schema(_SCAN_SCHEMA))
    scanned_df = materialize(
        matches_df.withColumn("row", monotonically_increasing_id())
    )
    candidates_df = scanned_df.select(
        "row", "doc_id", "owner", "repository", inline("candidates")
    )

    verdict_sql = f"""CASE
        WHEN owners > {max_owners} OR owners > 1 AND repositories > {max_repositories}
        THEN 'example' WHEN looks_random THEN 'live' ELSE 'placeholder' END"""
    joined_df = skew_aware_join(
        candidates_df,
        _count_owners_and_repositories(candidates_df),
        ["value_hash"],
        "inner",
    )
    finding = expr(
        """struct(start, kind_order, kind, end, base, value_hash, owners, repositories, verdict,
            base OR verdict = 'live' AS reported)"""
    )
    by_row = joined_df.withColumn("verdict", expr(verdict_sql)).groupBy("row", "doc_id")
    findings_df = by_row.agg(sort_array(collect_list(finding)).alias("findings")).drop(
        "row"
    )
    no_findings_df = scanned_df.where("size(candidates) = 0").select(
        "doc_id", array().alias("findings")
    )
    return findings_df.unionByName(no_findings_df)


def _count_owners_and_repositories(candidates_df: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per value hash.

    Each step partially aggregates before its shuffle, so no value or owner becomes a hot key.
    """
    distinct_df = candidates_df.select("value_hash", "owner", "repository").distinct()
    per_owner_df = distinct_df.groupBy("value_hash", "owner").count()
    return per_owner_df.groupBy("value_hash").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def _find_candidates(
    text_array: pa.Array, patterns: Sequence[SecretPattern]
) -> list[list[tuple]]:
    """Prefilter texts with linear-time RE2, then extract offsets in Python for the few matches."""
    candidates: list[list[tuple]] = [[] for _ in range(len(text_array))]
    for pattern_index, spec in enumerate(patterns):
        matching_indices = pc.indices_nonzero(
            pc.match_substring_regex(text_array, spec.pattern)
        )
        for row_index in matching_indices.to_pylist():
            for match in re.finditer(
                spec.pattern, text_array[row_index].as_py(), re.ASCII
            ):
                value = match[match.re.groups]
                if len(value) >= spec.min_length:
                    match_fields = (
                        match.start(),
                        pattern_index,
                        spec.name,
                        match.end(),
                        spec.base,
                    )
                    digest = hashlib.sha256(value.encode()).digest()
                    candidates[row_index].append(
                        (*match_fields, digest, _looks_random(value))
                    )
    return candidates


def _looks_random(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= MIN_BITS_PER_CHARACTER and not _PLACEHOLDER_PATTERN.search(
        value.lower()
    )
