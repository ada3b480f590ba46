"""One shard of an Elias-Fano n-gram trie (Pibiri and Venturini, 2017).

A shard holds a range of the sorted n-grams. Depth 0 is the root, and the nodes at depth k are the
distinct k-word prefixes. Each depth stores:

- `pointers`: the offset of each node's children in the next depth;
- `words`: each child's id in the shard's `vocabulary`, added to the last entry of the previous
  context, which makes the whole level one ascending sequence;
- `own`: the discounted probability from the node's own count, quantised to a byte;
- `backoff`: a context's backoff weight for the next shorter context, also quantised to a byte.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stockwarden.llm.array_files import Arrays
from stockwarden.llm.batches import lengths_to_offsets
from stockwarden.llm.elias_fano import EliasFano, encode

# Code c represents 2 ** -((c / 36) ** 2), which gives large probabilities the most precision. The
# last code represents zero.
_QUANTISATION_SCALE = 36
CERTAIN, IMPOSSIBLE = 0, 255
PROBABILITIES = np.append(
    2.0 ** -((np.arange(IMPOSSIBLE) / _QUANTISATION_SCALE) ** 2), 0
)


@dataclass(frozen=True)
class TrieCounts:
    """Each node's occurrence count and number of distinct following words, by depth."""

    counts: list[np.ndarray]
    followers: list[np.ndarray]


def build_levels(
    ngrams: np.ndarray, counts: np.ndarray, last_discount: float
) -> tuple[Arrays, TrieCounts]:
    """Encode sorted, distinct n-grams as trie levels. `ngrams` has one row per word position.

    A highest-order n-gram whose count does not exceed the discount has zero discounted probability.
    It is pruned, but still counts towards its context.
    """
    size = len(counts)
    is_new_prefix = np.arange(size) == 0
    starts = [np.flatnonzero(is_new_prefix)]
    for words in ngrams:
        is_new_prefix[1:] |= words[1:] != words[:-1]
        starts.append(np.flatnonzero(is_new_prefix))

    def compute_pointers(depth: int) -> np.ndarray:
        return np.searchsorted(starts[depth + 1], np.append(starts[depth], size))

    follower_counts = [np.diff(compute_pointers(depth)) for depth in range(len(ngrams))]
    starts[-1] = np.flatnonzero(counts > last_discount)
    node_counts = [
        *(np.add.reduceat(counts, nodes) for nodes in starts[:-1]),
        counts[starts[-1]],
    ]

    hashes = [words[nodes] for words, nodes in zip(ngrams, starts[1:], strict=True)]
    vocabulary, word_ids = np.unique(np.concatenate(hashes), return_inverse=True)
    levels = {"vocabulary": encode(vocabulary)}
    for depth, level_word_ids in enumerate(
        np.split(word_ids + 1, lengths_to_offsets(list(map(len, hashes)))[1:-1])
    ):
        pointers = compute_pointers(depth)
        first_children = pointers[pointers < len(level_word_ids)]
        deltas = np.diff(level_word_ids, prepend=0)
        deltas[first_children] = level_word_ids[first_children]
        levels |= {
            f"pointers{depth}": encode(pointers),
            f"words{depth}": encode(lengths_to_offsets(deltas)),
        }
    return levels, TrieCounts(node_counts, follower_counts)


def smooth(
    levels: Arrays, trie_counts: TrieCounts, discounts: Sequence[float], strength: float
) -> Arrays:
    """Compute a shard's quantised probabilities from corpus-wide counts. Word counts stay exact."""
    values = {"word_counts": encode(lengths_to_offsets(trie_counts.counts[1]))}
    for depth, discount in enumerate(discounts, start=1):
        pointers = EliasFano.over(levels[f"pointers{depth}"])
        child_counts = np.diff(pointers[np.arange(pointers.count)])
        denominator = trie_counts.counts[depth] + strength
        discounted = (trie_counts.counts[depth + 1] - discount) / np.repeat(
            denominator, child_counts
        )
        backoff = (discount * trie_counts.followers[depth] + strength) / denominator
        values |= {
            f"own{depth}": _quantise(discounted),
            f"backoff{depth}": _quantise(backoff),
        }
    return values


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    codes = np.rint(
        _QUANTISATION_SCALE * np.sqrt(-np.log2(np.minimum(probabilities, 1)))
    )
    return np.minimum(codes, IMPOSSIBLE - 1).astype(np.uint8)


class TrieShard:
    """Serves lookups from the arrays of `build_levels` and `smooth` without copying them."""

    def __init__(self, arrays: Arrays):
        self.values = {
            name: array for name, array in arrays.items() if array.dtype == np.uint8
        }
        encoded_names = arrays.keys() - self.values.keys()
        self.sequences = {name: EliasFano.over(arrays[name]) for name in encoded_names}

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, Arrays]:
        """Return each n-gram's first-word count and its quantised codes for each context length.

        `own<k>` is for word k given the k preceding words, and `backoff<k>` is for that context.
        """
        nodes = self._children(0, np.zeros(ngrams.shape[1], np.int64), ngrams[0])
        cumulative_counts = self.sequences["word_counts"]
        word_counts = (
            cumulative_counts[nodes + 1] - cumulative_counts[np.maximum(nodes, 0)]
        )
        codes = {}
        for depth in range(1, len(ngrams)):
            codes[f"backoff{depth}"] = self._codes(f"backoff{depth}", nodes, CERTAIN)
            nodes = self._children(depth, nodes, ngrams[depth])
            codes[f"own{depth}"] = self._codes(f"own{depth}", nodes, IMPOSSIBLE)
        return word_counts, codes

    def _children(self, depth: int, nodes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Find each word's child node relative to its context's base value, or -1 if missing."""
        pointers = self.sequences[f"pointers{depth}"]
        level = self.sequences[f"words{depth}"]
        word_ids = self.sequences["vocabulary"].find(words) + 1
        valid_indices = np.flatnonzero((nodes >= 0) & (word_ids > 0))
        begin = pointers[nodes[valid_indices]]
        end = pointers[nodes[valid_indices] + 1]
        matches = level.find(level[begin] + word_ids[valid_indices])
        children = np.full(len(nodes), -1)
        children[valid_indices] = np.where(
            (begin < matches) & (matches <= end), matches - 1, -1
        )
        return children

    def _codes(self, name: str, nodes: np.ndarray, default: int) -> np.ndarray:
        codes = np.full(len(nodes), default, np.uint8)
        codes[nodes >= 0] = self.values[name][nodes[nodes >= 0]]
        return codes
