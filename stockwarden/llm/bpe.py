"""Byte-level BPE encoding and decoding using the ranks from a `.tiktoken` file.

Each task pre-tokenizes a few megabytes of text at a time, encodes each distinct pre-token once
using the rank queue in `bpe_merges`, and concatenates the resulting ids for each document.

Ids are stored in the format trainers expect: little-endian unsigned 32-bit integers in a binary
column, readable with `numpy.frombuffer(token_ids, "<u4")`. No shuffle is required.
"""

import base64
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from stockwarden.llm.batches import (
    lengths_to_offsets,
    pack_bytes,
    split_batches_by_bytes,
)
from stockwarden.llm.bpe_merges import BpeEncoder, Ranks
from stockwarden.llm.documents import texts

# Pre-tokenization pattern used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, the version tiktoken uses for pre-tokenization.
_POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD-A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EEE 11B0A 11DB0-11DF1 1246F-1247F 12550-12686 16EA0-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-3FC3F"""
_POST_UNICODE_16_PATTERN = (
    "[" + regex.sub(r"\s*(\w+)", r"\\x{\1}", _POST_UNICODE_16_RANGES) + "]"
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Chunk sizes in bytes for pre-tokenization and for merging or decoding, respectively.
_TEXT_BYTES = 8 * 2**20
_BATCH_BYTES = 2**20


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a local file with one base64 token and its rank (also its token id) per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_documents(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode each document's full text, returning `doc_id`, `token_ids` and `n_tokens`.

    No special tokens are used. Pairs of equal rank merge leftmost first. Null and empty texts
    produce no tokens. Document ids are passed through, including nulls and duplicates. Empty input
    gives empty output. The ranks are broadcast, as their size depends only on the vocabulary.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a rank for every single byte.")
    vocabulary = docs.sparkSession.sparkContext.broadcast(dict(ranks))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BpeEncoder(vocabulary.value)
        for chunk in split_batches_by_bytes(batches, "text", _TEXT_BYTES):
            ids = _encode_texts(chunk["text"], encoder, pattern)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "token_ids": ids})

    encoded = texts(docs).mapInArrow(encode, "doc_id long, token_ids binary")
    return encoded.withColumn(
        "n_tokens", expr(f"octet_length(token_ids) div {TOKEN_ID_DTYPE.itemsize}")
    )


def decode_documents(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing it if it already exists.

    The output stays binary because a token may be only part of a character. Null `token_ids` are
    treated as empty. Out-of-vocabulary or truncated ids make `decoded` null.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(_build_token_lookup(ranks))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_bytes(batches, "token_ids", _BATCH_BYTES):
            yield chunk.append_column(
                "decoded", _decode_token_ids(chunk["token_ids"], vocabulary.value)
            )

    df = encoded.drop("decoded").withColumn(
        "token_ids", coalesce("token_ids", lit(b""))
    )
    return df.mapInArrow(
        decode, df.withColumn("decoded", lit(None).cast("binary")).schema
    )


def _encode_texts(column: pa.Array, encoder: BpeEncoder, pattern: str) -> pa.Array:
    pre_token_to_index: dict[str, int] = defaultdict(count().__next__)
    indices_by_row = [
        np.fromiter(
            map(pre_token_to_index.__getitem__, pre_tokens), np.int32, len(pre_tokens)
        )
        for pre_tokens in _pre_tokenize(column, pattern)
    ]
    unique_pre_tokens = pa.record_batch(
        {"bytes": pa.array(list(pre_token_to_index), pa.string()).cast(pa.binary())}
    )
    packed = [pa.array([], pa.binary())]
    for chunk in split_batches_by_bytes([unique_pre_tokens], "bytes", _BATCH_BYTES):
        ids, lengths = encoder.encode(chunk["bytes"].to_numpy(zero_copy_only=False))
        packed.append(
            pack_bytes(ids.astype(TOKEN_ID_DTYPE), lengths * TOKEN_ID_DTYPE.itemsize)
        )
    return _concat_parts_by_row(pa.concat_arrays(packed), indices_by_row)


def _pre_tokenize(column: pa.Array, pattern: str) -> Iterator[list[str]]:
    """Split texts into pre-tokens, matching post-Unicode 16 characters as private-use ones."""
    splitter = regex.compile(pattern)
    masked_texts = pc.replace_substring_regex(
        column, _POST_UNICODE_16_PATTERN, "\ue000"
    )
    for text, masked_text in zip(map(str, column), map(str, masked_texts), strict=True):
        if text == masked_text and not splitter.groups:
            yield splitter.findall(text)
        else:
            yield [
                text[match.start() : match.end()]
                for match in splitter.finditer(masked_text)
            ]


def _build_token_lookup(ranks: Ranks) -> pa.Array:
    """Build an id-to-token array. Unused ids and a final out-of-range sentinel entry are null."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary())


def _decode_token_ids(token_ids: pa.Array, token_lookup: pa.Array) -> pa.Array:
    unknown_id = np.array([len(token_lookup) - 1], TOKEN_ID_DTYPE)
    ids_by_row = [
        (
            unknown_id
            if len(ids) % TOKEN_ID_DTYPE.itemsize
            else np.minimum(np.frombuffer(ids, TOKEN_ID_DTYPE), unknown_id)
        )
        for ids in token_ids.to_pylist()
    ]
    return _concat_parts_by_row(token_lookup, ids_by_row)


def _concat_parts_by_row(parts: pa.Array, indices_by_row: list[np.ndarray]) -> pa.Array:
    """Concatenate the binary `parts` at each row's indices. Any null part makes the row null."""
    offsets = lengths_to_offsets(np.fromiter(map(len, indices_by_row), np.int64))
    parts_by_row = pa.LargeListArray.from_arrays(
        offsets, parts.take(np.concatenate(indices_by_row))
    )
    return pc.binary_join(parts_by_row, b"")
