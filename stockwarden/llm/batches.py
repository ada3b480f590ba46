"""Helpers for task code that works on Arrow batches with bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pack_bytes(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Cut bytes into binary values of the given sizes."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def unpack_bytes(blocks: pa.Array) -> np.ndarray:
    """The bytes of binary values, end to end."""
    return np.frombuffer(b"".join(blocks.to_numpy(zero_copy_only=False)), np.uint8)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches, between rows, into pieces with about `limit` bytes in a column without nulls."""
    for batch in batches:
        yield from _split_batch(batch, pc.binary_length(batch[column]), limit)


def split_batches_by_weight(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces in which an integer column adds up to about `limit`."""
    for batch in batches:
        yield from _split_batch(batch, batch[column], limit)


def _split_batch(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """No piece exceeds the limit by as much as its last row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes.to_numpy())[:-1] // limit, prepend=-1)
    )
    return (batch[start:end] for start, end in pairwise([*starts.tolist(), len(batch)]))


def runs(batch: pa.RecordBatch, *keys: str) -> list[slice]:
    """The runs of rows with equal integer `keys` in a batch that has rows."""
    values = np.column_stack([batch[key].to_numpy() for key in keys])
    changes = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
    return [slice(*ends) for ends in pairwise([0, *changes.tolist(), len(batch)])]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Recut sorted batches so that none ends within a group, which must be of bounded size."""
    unfinished: list[pa.RecordBatch] = []
    for more in filter(len, batches):
        batch = pa.concat_batches([*unfinished, more])
        *finished, last = runs(batch, *keys)
        unfinished = [batch[last]]
        if finished:
            yield batch[: last.start], finished
    for batch in unfinished:
        yield batch, [slice(0, len(batch))]


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Each `key` of sorted batches with its rows, which arrive in parts and may be any number."""
    parts = (batch[run] for batch in filter(len, batches) for run in runs(batch, key))
    return groupby(parts, lambda part: part[key][0].as_py())


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, with A to Z lower-cased, and the number of words per text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(pc.list_flatten(split).cast(pa.large_binary()))
    spellings = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )
    entries = encoded.indices.to_numpy()
    # White space at either end of a text leaves an empty string there.
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[entries]
    owners = pc.list_parent_indices(split).to_numpy()[is_word]
    return hashes[entries[is_word]], np.bincount(owners, minlength=len(texts))
