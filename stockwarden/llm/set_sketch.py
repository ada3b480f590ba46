"""Word-shingle sets and their SetSketches (Ertl, 2021).

For each register, every shingle is hashed to an exponentially distributed value. The register
stores the minimum on a logarithmic scale, truncated to 16 bits. The sketch of a union is the
register-wise maximum. The register collision probability of two sets approximates their Jaccard
similarity.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from stockwarden.llm.batches import lengths_to_offsets, hash_words

REGISTER_DTYPE = np.dtype("<u2")

_SHINGLE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIMILARITY_GRID = np.linspace(0, 1, 51)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A text with at least one but fewer than `width` words produces a single shingle.
    """
    hashes, word_counts = hash_words(texts)
    padded = np.insert(hashes, np.repeat(np.cumsum(word_counts), width), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        shingles *= _SHINGLE_MULTIPLIER
        shingles += padded[offset : offset + len(shingles)]
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = lengths_to_offsets(word_counts + width)[:-1]
    return [
        _sorted_unique(shingles[start : start + size])
        for start, size in zip(starts, sizes, strict=True)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


@dataclass(frozen=True)
class SetSketch:
    """SetSketch parameters: register count, logarithm `base` and exponential `rate`."""

    registers: int
    base: float = 1.001
    rate: float = 20.0

    def of(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one row of registers per set of hashes. Empty sets produce all zeros."""
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        elements = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.empty((self.registers, len(starts)), np.uint32)
        for register in range(self.registers):
            multiplier = np.uint32(xxhash.xxh32_intdigest(b"", seed=register) | 1)
            np.minimum.reduceat(elements * multiplier, starts, out=min_hashes[register])

        # The uniform-to-exponential transform is monotonic, so only the minimum needs converting.
        exponential = -np.log1p(-(min_hashes.T + 0.5) / 2**32) / self.rate
        scaled = np.floor(1 - np.log(exponential) / np.log(self.base))
        sketches = np.zeros((len(sets), self.registers), REGISTER_DTYPE)
        sketches[sizes > 0] = scaled.clip(0, np.iinfo(REGISTER_DTYPE).max)
        return sketches

    @staticmethod
    def merge(sketches: np.ndarray) -> np.ndarray:
        """Merge sketches into the sketch of the union of their sets."""
        return sketches.max(axis=0)

    def log_likelihood(
        self,
        sketch: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
        jaccard: np.ndarray,
    ) -> np.ndarray:
        """Compute the log likelihood of each `jaccard` value from register-wise comparisons.

        Returns one row per sketch in `other_sketches`. Similarities are capped at the maximum that
        the set sizes allow.
        """
        n_greater = (sketch > other_sketches).sum(axis=1, keepdims=True)
        n_less = (sketch < other_sketches).sum(axis=1, keepdims=True)
        share = (size / (size + other_sizes))[:, None]
        other_share = 1 - share
        jaccard = np.minimum(
            jaccard, np.minimum(share / other_share, other_share / share)
        )
        p_greater = self._chance_to_exceed(share - other_share * jaccard)
        p_less = self._chance_to_exceed(other_share - share * jaccard)
        mismatch_term = n_greater * np.log(p_greater) + n_less * np.log(p_less)
        return mismatch_term + (self.registers - n_greater - n_less) * np.log1p(
            -p_greater - p_less
        )

    def similarity(
        self,
        sketch: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return joint maximum-likelihood estimates of Jaccard similarity, in steps of 0.02."""
        log_likelihoods = self.log_likelihood(
            sketch, size, other_sketches, other_sizes, _SIMILARITY_GRID
        )
        max_similarity = np.minimum(size, other_sizes) / np.maximum(size, other_sizes)
        return np.minimum(
            _SIMILARITY_GRID[log_likelihoods.argmax(axis=1)], max_similarity
        )

    def could_reach(
        self,
        sketch: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
        threshold: Fraction,
        tolerance: float,
    ) -> np.ndarray:
        """Check if a similarity >= `threshold` is within `tolerance` of the maximum log likelihood.

        `threshold` itself is also evaluated, because the next grid point may imply an exact subset,
        which a single register can rule out.
        """
        grid = np.append(_SIMILARITY_GRID, float(threshold))
        log_likelihoods = self.log_likelihood(
            sketch, size, other_sketches, other_sizes, grid
        )
        is_plausible = (
            log_likelihoods[:, grid >= float(threshold)].max(axis=1)
            >= log_likelihoods.max(axis=1) - tolerance
        )
        min_size = np.minimum(size, other_sizes)
        max_size = np.maximum(size, other_sizes)
        return is_plausible & (
            min_size * threshold.denominator >= max_size * threshold.numerator
        )

    def _chance_to_exceed(self, exclusive_share: np.ndarray) -> np.ndarray:
        """Return the probability that one set's register exceeds the other's.

        `exclusive_share` is the fraction of the union that belongs only to that set.
        """
        return -np.log1p(
            -np.maximum(exclusive_share, 1e-12) * (1 - 1 / self.base)
        ) / np.log(self.base)
