"""Shuffle format for n-grams: counted per chunk of texts, sorted, and split into a block per shard.

One row per token would make the shuffle many times larger than the corpus. A block stores its
n-grams as varints, with one binary column per word position. Frequent words are encoded by their
rank, which is short, and all others by their hash. Blocks have no header and can be concatenated,
so even a block of one n-gram costs no more than a plain row.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stockwarden.llm.batches import (
    lengths_to_offsets,
    pack_bytes,
    unpack_bytes,
    hash_words,
)

# Words are 62-bit hashes offset by this value, so they cannot collide with ranks. The first three
# values are the start-of-text, end-of-text and padding tokens.
_HASH_CODE_OFFSET = 2**62
START, END, PADDING = range(_HASH_CODE_OFFSET, _HASH_CODE_OFFSET + 3)


@dataclass(frozen=True)
class Chunk:
    """The n-grams of a batch of texts; one begins at each start token, word and end token.

    `grams` holds the sorted, distinct n-grams, with one row of indices into `words` per word
    position. `layout` holds the index of the n-gram that begins at each token, and `lengths` the
    number of tokens in each text.
    """

    words: np.ndarray
    grams: np.ndarray
    counts: np.ndarray
    layout: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Chunk":
        """Count the n-grams in a batch of complete texts."""
        hashes, n_words = hash_words(texts)
        special_tokens = [END, *[PADDING] * (order - 1), START]
        text_ends = np.repeat(np.cumsum(n_words), len(special_tokens))
        word_codes = (hashes >> np.uint64(2)).view(np.int64) | _HASH_CODE_OFFSET
        tokens = np.roll(
            np.insert(word_codes, text_ends, np.tile(special_tokens, len(n_words))), 1
        )
        words, word_ids = np.unique(tokens, return_inverse=True)
        positions = np.flatnonzero(tokens != PADDING)
        ngrams, layout = distinct_columns(
            word_ids[positions + np.arange(order)[:, None]], len(words)
        )
        return cls(words, ngrams, np.bincount(layout), layout, n_words + 2)


def distinct_columns(matrix: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct columns and inverse indices. Values must be below `bound`."""
    keys = np.zeros(matrix.shape[1], np.int64)
    capacity = 2**63
    for row in matrix:
        if capacity < bound:
            keys, capacity = np.unique(keys, return_inverse=True)[1], 2**63 // len(keys)
        keys = keys * bound + row
        capacity = capacity // bound
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    column_indices = np.empty(len(unique_keys), np.int64)
    column_indices[inverse] = np.arange(len(keys))
    return matrix[:, column_indices], inverse


class ShardRouter:
    """Range-partitions n-grams into shards. Each row of `splitters` starts a new shard."""

    def __init__(self, splitters: np.ndarray, frequent_words: np.ndarray):
        self.splitters = _to_sort_keys(splitters)
        self.frequent_words = np.append(frequent_words, np.iinfo(np.int64).max)
        self.ranks = np.argsort(self.frequent_words)
        self.sorted_words = self.frequent_words[self.ranks]
        self.columns = word_columns(splitters.shape[1])

    def blocks(self, chunk: Chunk) -> dict[str, np.ndarray | pa.Array]:
        """Encode a chunk as blocks, with `shard`, `size` and one column per word position."""
        boundaries = np.searchsorted(
            _to_sort_keys(chunk.words[chunk.grams.T]), self.splitters
        )
        sizes = np.diff(boundaries, prepend=0, append=len(chunk.counts))
        shards = np.flatnonzero(sizes)
        indices = np.searchsorted(self.sorted_words, chunk.words)
        word_codes = np.where(
            self.sorted_words[indices] == chunk.words, self.ranks[indices], chunk.words
        )
        packed = (
            pack_integers(word_codes[word_ids], sizes[shards])
            for word_ids in chunk.grams
        )
        return {
            "shard": shards,
            "size": sizes[shards],
            **dict(zip(self.columns, packed)),
        }

    def grams(self, blocks: pa.RecordBatch) -> np.ndarray:
        """Decode blocks into n-grams, with one row of hashes per word position."""
        words = np.stack([unpack_integers(blocks[column]) for column in self.columns])
        is_rank = words < _HASH_CODE_OFFSET
        words[is_rank] = self.frequent_words[words[is_rank]]
        return words


def word_columns(order: int) -> list[str]:
    """Return the names of a block's word columns."""
    return [f"word{position}" for position in range(order)]


def pack_integers(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Varint-encode runs of non-negative integers; each byte's top bit is the continuation bit."""
    lengths = np.searchsorted(1 << 7 * np.arange(1, 9), values, side="right") + 1
    offsets = lengths_to_offsets(lengths)
    packed = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        continued = np.flatnonzero(values > 127)
        packed[positions] = values & 127
        packed[positions[continued]] |= 128
        values = values[continued] >> 7
        positions = positions[continued] + 1
    return pack_bytes(packed, np.diff(offsets[lengths_to_offsets(sizes)]))


def unpack_integers(blocks: pa.Array) -> np.ndarray:
    """Decode the output of `pack_integers` into one flat array."""
    packed = unpack_bytes(blocks)
    positions = np.flatnonzero(packed < 128)
    values = packed[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(positions):
        continued = np.flatnonzero(packed[positions - 1] > 127)
        pending = pending[continued]
        positions = positions[continued] - 1
        values[pending] = values[pending] << 7 | packed[positions] & 127
    return values


def _to_sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Convert rows of hashes to byte strings with the same sort order."""
    return np.ascontiguousarray(ngrams, ">i8").view(f"S{8 * ngrams.shape[1]}").ravel()
