"""Elias-Fano encoding of sorted integers, with vectorized random access and successor search.

The low bits of each value are packed contiguously. The high part of value i sets bit (high + i) in
a bit vector. This takes about 2 + log2(max_value / count) bits per value.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_HEADER_WORDS = 3


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty array of non-negative, non-decreasing integers as 64-bit words."""
    count, max_value = len(values), int(values[-1])
    width = max((max_value // count).bit_length() - 1, 0)
    high = np.zeros(((max_value >> width) + count) // 64 * 64 + 128, bool)
    high[(values >> width) + np.arange(count)] = True

    word_index, shift = _locate_low_bits(np.arange(count), width)
    low_bits = (values & (1 << width) - 1).astype(np.uint64)
    low = np.zeros(count * width // 64 + 2, np.uint64)
    np.add.at(low, word_index, low_bits << shift)
    np.add.at(low, word_index + 1, low_bits >> 64 - shift)
    header = np.array([count, width, len(low)], np.uint64)
    return np.concatenate([header, low, np.packbits(high).view(np.uint64)])


@dataclass(frozen=True)
class EliasFano:
    """A view over an encoded sequence. The bit vector's select indexes are built lazily."""

    count: int
    width: int
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def over(cls, words: np.ndarray) -> "EliasFano":
        """Create a zero-copy view over the output of `encode`."""
        count, width, num_low_words = words[:_HEADER_WORDS].tolist()
        return cls(count, width, *np.split(words[_HEADER_WORDS:], [num_low_words]))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._ones[positions] - positions) << self.width | self._low_bits(
            positions
        )

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of the first value >= each target, or `count` if there is none."""
        bucket = np.minimum(targets >> self.width, len(self._bucket_starts) - 2)
        start = self._bucket_starts[bucket]
        end = self._bucket_starts[bucket + 1]
        target_low_bits = targets & (1 << self.width) - 1
        active = np.flatnonzero(start < end)
        while len(active):
            middle = (start[active] + end[active]) // 2
            too_small = self._low_bits(middle) < target_low_bits[active]
            start[active[too_small]] = middle[too_small] + 1
            end[active[~too_small]] = middle[~too_small]
            active = active[start[active] < end[active]]
        return start

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the first position of each target, or -1 if it is not found."""
        positions = np.minimum(self.successor(targets), self.count - 1)
        return np.where(self[positions] == targets, positions, -1)

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self.high.view(np.uint8)).view(bool))

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        """The number of values before each high-bits bucket. Each zero bit terminates a bucket."""
        zeros = np.flatnonzero(np.unpackbits(~self.high.view(np.uint8)).view(bool))
        return np.concatenate([[0], zeros - np.arange(len(zeros))])

    def _low_bits(self, positions: np.ndarray) -> np.ndarray:
        word_index, shift = _locate_low_bits(positions, self.width)
        bits = self.low[word_index] >> shift | self.low[word_index + 1] << 64 - shift
        return bits.view(np.int64) & (1 << self.width) - 1


def _locate_low_bits(
    positions: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit offset at which each value's low bits start."""
    bit_index = positions * width
    return bit_index >> 6, (bit_index & 63).astype(np.uint64)
