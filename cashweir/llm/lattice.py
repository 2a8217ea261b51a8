"""Subword segmentation lattices and the forward-backward algorithm over them, in log space."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from cashweir.llm.arrays import (
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    runs,
)

WORD_BOUNDARY_MARKER = "\u2581"
ALPHABET_SIZE = 257
END_OF_WORD = 256


class PieceVocabulary:
    """The ``pieces`` of a SentencePiece model as bytes, with ``probabilities`` derived from their scores.

    Unigram model scores are log-probabilities. BPE model scores are only ranks, which are converted to probabilities
    using Zipf's law. Single bytes missing from the vocabulary are added with the minimum probability (byte fallback),
    so every text has a segmentation.
    """

    def __init__(self, scores: dict[bytes, float]) -> None:
        self.pieces = [
            *scores,
            *(piece for byte in range(256) if (piece := bytes([byte])) not in scores),
        ]
        values = np.array(list(scores.values()))
        are_ranks = (values == values.round()).all()
        weights = (
            1 / (1 + np.argsort(np.argsort(-values, kind="stable")))
            if are_ranks
            else np.exp(values)
        )
        weights = np.pad(
            weights, (0, len(self.pieces) - len(weights)), constant_values=weights.min()
        )
        self.probabilities = weights / weights.sum()

    @classmethod
    def read(cls, path: str) -> "PieceVocabulary":
        """Load the normal pieces from a ``.model`` file, replacing the word boundary marker with a space."""
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        )
        scores = {
            model.id_to_piece(piece): model.get_score(piece) for piece in normal_ids
        }
        return cls(
            {
                piece.replace(WORD_BOUNDARY_MARKER, " ").encode(): score
                for piece, score in scores.items()
            }
        )

    @cached_property
    def trie(self) -> tuple[pd.Index, np.ndarray]:
        """The trie's transitions and each node's piece id, or -1 if it has none.

        Transition i has the key ``node * ALPHABET_SIZE + byte`` and leads to node i + 1.
        """
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        piece_by_node = np.full(len(prefixes), -1)
        piece_by_node[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        return (
            pd.Index(
                [
                    node_ids[prefix[:-1]] * ALPHABET_SIZE + prefix[-1]
                    for prefix in prefixes[1:]
                ]
            ),
            piece_by_node,
        )


class Lattice:
    """Lattices for a batch of words, each prefixed with a space. Nodes are byte boundaries and edges are pieces."""

    def __init__(self, words: pa.Array, vocabulary: PieceVocabulary) -> None:
        data, offsets = flatten_binary_array(words)
        node_counts = np.diff(offsets) + 2
        self._firsts = lengths_to_offsets(node_counts)[:-1]
        self._lasts = lengths_to_offsets(node_counts)[1:] - 1
        self._word_of = lengths_to_row_indices(node_counts)
        self._depth_of = concat_ranges(0, node_counts)
        symbols = np.full(len(self._word_of), END_OF_WORD)
        symbols[self._firsts] = ord(" ")
        symbols[concat_ranges(self._firsts + 1, node_counts - 2)] = np.frombuffer(
            data, np.uint8
        )

        transitions, piece_by_node = vocabulary.trie
        starts = np.arange(len(symbols))
        trie_nodes = 0
        edges = []
        while len(starts):
            trie_nodes = (
                transitions.get_indexer(
                    trie_nodes * ALPHABET_SIZE + symbols[starts + len(edges)]
                )
                + 1
            )
            starts = starts[trie_nodes > 0]
            trie_nodes = trie_nodes[trie_nodes > 0]
            pieces = piece_by_node[trie_nodes]
            match_starts = starts[pieces >= 0]
            edges.append(
                (match_starts, match_starts + len(edges) + 1, pieces[pieces >= 0])
            )
        self._starts, self._ends, self._pieces = map(np.concatenate, zip(*edges))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        return self._forward(log_probabilities[self._pieces])[self._lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting each word's segmentations by posterior probability."""
        weights = log_probabilities[self._pieces]
        forward = self._forward(weights)
        distance_to_end = self._lasts[self._word_of[self._ends]] - self._ends
        backward = self._sweep(
            self._lasts, self._ends, self._starts, weights, distance_to_end
        )
        word_ids = self._word_of[self._starts]
        posteriors = np.exp(
            forward[self._starts]
            + weights
            + backward[self._ends]
            - forward[self._lasts][word_ids]
        )
        return np.bincount(
            self._pieces, posteriors * word_counts[word_ids], len(log_probabilities)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._firsts,
            self._starts,
            self._ends,
            weights,
            self._depth_of[self._starts],
        )

    def _sweep(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        """Return each node's log-sum-exp over the paths from its word's start node, vectorized across words."""
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        weights = weights[order]
        log_sums = np.full(len(self._word_of), -np.inf)
        log_sums[start_nodes] = 0
        for offset, length in zip(*runs(steps[order])):
            step = slice(offset, offset + length)
            log_sums[targets[step]] = np.logaddexp(
                log_sums[targets[step]], log_sums[sources[step]] + weights[step]
            )
        return log_sums
