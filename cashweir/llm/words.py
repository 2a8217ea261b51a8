"""Vectorized tokenization of texts into lowercase words, and hashing of words and word n-grams."""

import string

import numpy as np
import pyarrow as pa

from cashweir.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A batch of texts split into words on ``separators``. The only normalization is lowercasing A-Z.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        encoded = texts.cast(pa.binary()).to_pylist()
        translation_table = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )
        self.data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in encoded])
        )
        self.counts = np.diff(self.offsets)

    def as_array(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        return to_binary_array(
            self.data.translate(None, b" "), lengths_to_offsets(self.ends - self.starts)
        )

    def passage(self, first: int, last: int) -> list[bytes]:
        """Return the words from index ``first`` to ``last``, inclusive."""
        return self.data[self.starts[first] : self.ends[last]].split()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, reading the whole word in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix(uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        offset = 8 * concat_ranges(1, n_extra_chunks)
        chunks = (
            uint64_view[self.starts[word_idx] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        np.add.at(
            hashes, word_idx, mix(mix(chunks) + offset.view(np.uint64) * GOLDEN_GAMMA)
        )
        return mix(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a non-negative 63-bit hash of each sequence of ``n`` consecutive words."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:count].copy()
    for position in range(1, n):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[position : position + count]
    return (mix(hashes) >> 1).view(np.int64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
