"""Tests for byte-level BPE: round trips and parity with tiktoken and a reference encoder."""

import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwarden.llm import queries
from stockwarden.llm.bpe import SPLIT_PATTERN, decode_documents, encode_documents
from stockwarden.llm.bpe_merges import BpeEncoder, RankQueue
from tests.llm import corpora

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return queries.load_default_ranks()


@pytest.fixture(scope="module")
def packed_ids(ranks):
    encoding = tiktoken.Encoding(
        "x", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@given(st.lists(st.tuples(st.integers(0, 200_000), st.integers(0, 9))))
@settings(deadline=None, database=None)
def test_rank_queue_drains_in_sorted_order(entries):
    queue = RankQueue(200_001)
    for batch in (entries[::2], entries[1::2]):
        queue.push(*np.array(batch, np.int64).reshape(-1, 2).T)
    assert [
        (rank, pos) for rank, positions in queue.drain() for pos in positions
    ] == sorted(entries)


def reference_bpe_encode(pre_token: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [pre_token] if pre_token in ranks else [bytes([byte]) for byte in pre_token]
    while any(
        pair_ranks := [ranks.get(left + right) for left, right in pairwise(parts)]
    ):
        pos = pair_ranks.index(min(filter(None, pair_ranks)))
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, min_size=4),
    st.lists(st.one_of(st.text("ab"), st.text("ab", min_size=30)).map(str.encode)),
)
@settings(deadline=None, database=None, max_examples=300)
def test_merges_lowest_rank_first_for_any_vocabulary(tokens, pre_tokens):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + 99 * i for i, token in enumerate(tokens)
    }
    ids, lengths = BpeEncoder(ranks).encode(pre_tokens)
    actual = [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths))[:-1]
    ]
    assert actual == [
        reference_bpe_encode(pre_token, ranks) for pre_token in pre_tokens
    ]


def test_query_digests_match_tiktoken(spark, small_feeds, packed_ids):
    def build_expected_row(text: str) -> tuple:
        ids = packed_ids(text)
        return len(ids) // 4, *(
            hashlib.sha256(data).hexdigest() for data in (ids, text.encode())
        )

    actual = {
        row[0]: row[1:] for row in queries.bpe_round_trip(spark, small_feeds).collect()
    }
    assert actual == {
        doc_id: build_expected_row(text)
        for doc_id, text in corpora.read_column_by_doc_id(small_feeds).items()
    }


def test_edge_cases_and_long_pre_tokens_match_tiktoken(spark, ranks, packed_ids):
    rng = random.Random(3)
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    rows = [
        *corpora.edge_case_documents(),
        (10, "a" * 50_001),
        (11, "".join(rng.choices("acgt", k=50_000))),
        (12, "it's  I'LL <|endoftext|>\u2003\u2003x ²Ⅷ \n\n  y" + " " * 999),
        (13, "'s".join(map(chr, rng.sample(code_points, 20_000)))),
    ]
    decoded_df = decode_documents(
        encode_documents(corpora.create_documents_df(spark, rows), ranks), ranks
    )
    actual = [(row.doc_id, row.token_ids, row.decoded) for row in decoded_df.collect()]
    assert actual == [
        (doc_id, packed_ids(text), (text or "").encode()) for doc_id, text in rows
    ]


def test_unknown_and_malformed_ids_decode_to_null(spark):
    ids = [b"a\0\0\0\xc3\0\0\0", None, b"a\0\0\0\0\1\0\0", b"\xff" * 4, b"a\0\0"]
    encoded_df = spark.createDataFrame(
        pa.table({"token_ids": ids, "decoded": [0] * len(ids)})
    )
    decoded = [
        row.decoded for row in decode_documents(encoded_df, BYTE_RANKS).collect()
    ]
    assert decoded == [b"a\xc3", b"", None, None, None]


def test_handles_empty_input_and_rejects_incomplete_byte_vocabulary(spark):
    empty_df = corpora.create_documents_df(spark, [])
    assert (
        decode_documents(encode_documents(empty_df, BYTE_RANKS), BYTE_RANKS).collect()
        == []
    )
    with pytest.raises(ValueError, match="every single byte"):
        encode_documents(empty_df, {b"a": 0})
