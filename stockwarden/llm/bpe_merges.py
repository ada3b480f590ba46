"""Byte-pair encoding (BPE) merges using a hierarchical-bitmap priority queue.

The parts (subword tokens) of all input pre-tokens form one linked list, with no links across
pre-token boundaries. Each adjacent pair that forms a vocabulary token is queued in the bucket for
that token's rank, and find-first-set on a bitmap selects the lowest non-empty bucket. Its entries
are merged in one batch, skipping those invalidated by an earlier merge. No step scans a pre-token,
so a million-byte pre-token costs no more per byte than a short word.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np

from stockwarden.llm.batches import lengths_to_offsets

Ranks = Mapping[bytes, int]

_NONE = -1
_CANDIDATE_BATCH_SIZE = 2**17


class RankQueue:
    """Priority queue of positions, bucketed by merge rank and indexed by a tree of 64-bit words.

    A set bit in the first level marks a non-empty bucket. A set bit in any higher level marks a
    non-zero word in the level below. The top level is a single word.
    """

    def __init__(self, num_ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels = [[0] * (num_ranks // 64 + 1)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * (len(self.levels[-1]) // 64 + 1))

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add positions to their rank buckets. Safe to call while the queue is being drained."""
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=_NONE))
        bounds = pairwise([*starts.tolist(), len(ranks)])
        for rank, (start, end) in zip(ranks[starts].tolist(), bounds, strict=True):
            if rank not in self.buckets:
                self._mark(rank)
            self.buckets.setdefault(rank, []).append(positions[start:end])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank and its sorted positions until the queue is empty."""
        while self.levels[-1][0]:
            rank = 0
            for words in reversed(self.levels):
                lowest_set_bit = words[rank] & -words[rank]
                rank = 64 * rank + lowest_set_bit.bit_length() - 1
            self._unmark(rank)
            yield rank, np.sort(np.concatenate(self.buckets.pop(rank)))

    def _mark(self, index: int) -> None:
        for words in self.levels:
            index, bit = divmod(index, 64)
            words[index] |= 1 << bit

    def _unmark(self, index: int) -> None:
        for words in self.levels:
            index, bit = divmod(index, 64)
            words[index] &= ~(1 << bit)
            if words[index]:
                break


class BpeEncoder:
    """Encodes pre-tokens using a vocabulary whose merge ranks are also its token IDs."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self.no_token = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self.pairs, self.pair_ranks = np.array(
            [*sorted(pairs), (2**63 - 1, _NONE)]
        ).T.copy()

    def encode(self, pre_tokens: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the number of tokens for each pre-token.

        The lowest-ranked pair is merged first, with ties broken left to right.
        """
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        ids = np.array(
            [self.ranks.get(pre_token, _NONE) for pre_token in pre_tokens], np.int64
        )
        offsets = lengths_to_offsets(lengths)
        tokens = self.byte_ids[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        # Skip merging for pre-tokens that are already in the vocabulary.
        tokens[np.repeat(ids >= 0, lengths)] = self.no_token
        tokens[offsets[:-1][ids >= 0]] = ids[ids >= 0]

        merged = self._merged(tokens, offsets)
        token_positions = np.flatnonzero(merged != self.no_token)
        return merged[token_positions], np.diff(
            np.searchsorted(token_positions, offsets)
        )

    def _merged(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply all merges, storing each part at its start position.

        An appended sentinel acts as the neighbour at both ends of every pre-token.
        """
        tokens = np.append(tokens, np.int32(self.no_token))
        positions = np.arange(len(tokens), dtype=np.int32)
        next_pos, prev_pos = positions + 1, positions - 1
        next_pos[offsets - 1] = prev_pos[offsets] = positions[-1]
        pending_ranks = np.full_like(tokens, _NONE)
        queue = RankQueue(self.no_token)

        def enqueue_pairs(parts: np.ndarray) -> None:
            pending_ranks[parts] = ranks = self._rank(
                tokens[parts], tokens[next_pos[parts]]
            )
            queue.push(ranks[ranks >= 0], parts[ranks >= 0])

        for start in range(0, len(positions), _CANDIDATE_BATCH_SIZE):
            enqueue_pairs(positions[start : start + _CANDIDATE_BATCH_SIZE])
        for rank, entries in queue.drain():
            candidates = entries[pending_ranks[entries] == rank]
            if not len(candidates):
                continue
            parts = _drop_overlapping_pairs(candidates, next_pos)
            neighbours = tokens[prev_pos[parts]], tokens[next_pos[next_pos[parts]]]
            if len(parts) > 1 and self._is_undercut(rank, *neighbours):
                is_first = (
                    np.diff(np.searchsorted(offsets, candidates, "right"), prepend=0)
                    > 0
                )
                parts = candidates[is_first]
                enqueue_pairs(candidates[~is_first])

            removed = next_pos[parts]
            tokens[parts], tokens[removed], pending_ranks[removed] = (
                rank,
                self.no_token,
                _NONE,
            )
            next_pos[parts] = next_pos[removed]
            prev_pos[next_pos[parts]] = parts
            left = prev_pos[parts]
            enqueue_pairs(
                np.concatenate([parts, left[:1], left[1:][left[1:] != parts[:-1]]])
            )
        return tokens

    def _rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = np.int64(left) << 32 | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], _NONE
        )

    def _is_undercut(self, rank: int, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether a merge would create a lower-ranked pair, which must be merged first.

        If so, pairs of the current rank are merged one at a time within each pre-token. This is
        rare with a trained vocabulary.
        """
        ranks = np.concatenate(
            [self._rank(np.append(left, rank), rank), self._rank(rank, right)]
        )
        return bool(((ranks >= 0) & (ranks < rank)).any())


def _drop_overlapping_pairs(parts: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (e.g. `aaaa`), from the left."""
    overlaps = next_pos[parts[:-1]] == parts[1:]
    if not overlaps.any():
        return parts
    indices = np.arange(len(parts))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return parts[(indices - run_starts) % 2 == 0]
