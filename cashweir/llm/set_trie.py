"""Trie-based similarity join over a bounded collection of sorted sets."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from cashweir.llm.arrays import lengths_to_row_indices


class SetTrie:
    """Finds the pairs of sets whose Jaccard similarity meets a threshold.

    Each set is a path of tokens in ascending order, and sets with a common prefix share that part of the trie. All
    probe sets traverse the trie together, so their overlap with a shared edge is computed once for the whole subtree.
    A probe is pruned from a subtree as soon as the remaining tokens on either side cannot reach the required overlap.

    ``sizes`` may exceed the lengths of ``sets``: tokens known to have no match can be omitted.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> None:
        self._sizes, self._threshold = sizes, threshold
        unique_tokens, ranks, token_counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self.tokens = unique_tokens[token_counts > 1]
        is_shared = token_counts[ranks] > 1
        row_indices = lengths_to_row_indices([len(token_set) for token_set in sets])[
            is_shared
        ]
        ranks = (np.cumsum(token_counts > 1) - 1)[ranks[is_shared]]

        offsets = np.searchsorted(row_indices, np.arange(len(sets) + 1))
        self._paths = [ranks[start:stop] for start, stop in pairwise(offsets)]
        self._lengths = np.diff(offsets)
        self._ends = offsets[1:]
        self._entries = row_indices * len(self.tokens) + ranks
        self._bits = np.zeros((len(sets), len(self.tokens) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self._bits,
            (row_indices, ranks >> 6),
            np.uint64(1) << (ranks & 63).view(np.uint64),
        )

    def join(
        self, indexed_rows: np.ndarray, probes: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each matched indexed set with its matching probes. Without probes, self-join and emit each pair once."""
        leaves = np.array(
            sorted(
                indexed_rows, key=lambda row: self._paths[row].astype(">u4").tobytes()
            )
        )
        prefix_lengths = np.array(
            [
                _common_prefix_length(self._paths[left], self._paths[right])
                for left, right in pairwise(leaves)
            ]
        )
        leaf_positions = np.full(len(self._paths), len(leaves))
        leaf_positions[leaves] = np.arange(len(leaves))
        probes = leaves if probes is None else probes

        # Each stack entry holds a node (a range of sorted leaves), its parent's depth, and the probes' overlaps there.
        stack = [(0, len(leaves), 0, probes, np.zeros(len(probes), np.int64))]
        while stack:
            low, high, parent_depth, probes, overlaps = stack.pop()
            after_first_leaf = leaf_positions[probes] > low
            probes, overlaps = probes[after_first_leaf], overlaps[after_first_leaf]
            path = self._paths[leaves[low]]
            depth = (
                len(path) if high - low == 1 else prefix_lengths[low : high - 1].min()
            )
            if depth > parent_depth:
                overlaps = overlaps + self._overlaps(
                    probes, leaves[low], int(path[parent_depth]), int(path[depth - 1])
                )
            is_candidate = self._can_reach(
                probes, overlaps, leaves[low:high], path[:depth]
            )
            if not is_candidate.any():
                continue
            probes, overlaps = probes[is_candidate], overlaps[is_candidate]
            if high - low == 1:
                yield leaves[low], probes
            else:
                split_points = (
                    low + 1 + np.flatnonzero(prefix_lengths[low : high - 1] == depth)
                )
                stack += [
                    (start, stop, depth, probes, overlaps)
                    for start, stop in pairwise([low, *split_points, high])
                ]

    def first_common(self, row: int, matches: np.ndarray) -> np.ndarray:
        """Return the smallest token that set ``row`` shares with each set in ``matches``."""
        intersections = self._bits[matches] & self._bits[row]
        word_idx = (intersections != 0).argmax(axis=1)
        bits = intersections[np.arange(len(matches)), word_idx]
        return self.tokens[
            64 * word_idx + np.bitwise_count(~bits & (bits - np.uint64(1)))
        ]

    def _overlaps(
        self, probes: np.ndarray, row: int, first_rank: int, last_rank: int
    ) -> np.ndarray:
        """Count the tokens each probe shares with set ``row``, from ``first_rank`` to ``last_rank`` inclusive."""
        word_slice = slice(first_rank >> 6, (last_rank >> 6) + 1)
        edge_mask = self._bits[row, word_slice].copy()
        edge_mask[0] &= ~np.uint64((1 << (first_rank & 63)) - 1)
        edge_mask[-1] &= np.uint64((2 << (last_rank & 63)) - 1)
        return np.bitwise_count(self._bits[probes, word_slice] & edge_mask).sum(
            axis=1, dtype=np.int64
        )

    def _can_reach(
        self,
        probes: np.ndarray,
        overlaps: np.ndarray,
        subtree_rows: np.ndarray,
        prefix: np.ndarray,
    ) -> np.ndarray:
        """Return whether each probe can still match a set in the subtree. The result is exact at a leaf."""
        max_remaining = self._lengths[subtree_rows].max() - len(prefix)
        if max_remaining:
            next_rank = prefix[-1] + 1 if len(prefix) else 0
            probe_remaining = self._ends[probes] - np.searchsorted(
                self._entries, probes * len(self.tokens) + next_rank
            )
            overlaps = overlaps + np.minimum(probe_remaining, max_remaining)
        min_union_size = (
            self._sizes[probes] + self._sizes[subtree_rows].min() - overlaps
        )
        return (
            overlaps * self._threshold.denominator
            >= min_union_size * self._threshold.numerator
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
