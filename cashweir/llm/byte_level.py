"""Loading and pre-tokenization for byte-level BPE vocabularies in the ``tokenizers`` JSON format."""

import json
import os
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from cashweir.llm.arrays import to_binary_array, flatten_binary_array

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# The format maps these bytes to their Latin-1 characters, and all others to consecutive code points from U+0100.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_CODE_POINT = {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(256)) - set(VISIBLE_BYTES)))
}

# An apostrophe followed by one of these suffixes forms a separate pre-token.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

UNSEEN, LETTER, NUMBER, OTHER, SPACE = range(5)


class UnsupportedVocabularyError(ValueError):
    """Raised when a vocabulary uses options that deviate from plain byte-level BPE."""


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get(TOKENIZER_DIR_VARIABLE)
    if not directory:
        raise ValueError(
            f"name the folder that holds {filename}, or set {TOKENIZER_DIR_VARIABLE}"
        )
    return str(Path(directory) / filename)


class ByteLevelVocabulary:
    """A vocabulary that is loaded once on the driver and broadcast, so executors do not need access to the file.

    Raises :class:`UnsupportedVocabularyError` if the file is not plain byte-level BPE, e.g. if it has a normaliser.
    """

    def __init__(self, path: str) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(self.definition)
        _validate_byte_level_spec(spec, path)
        self.special = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }

    def tokens_and_merges(self) -> tuple[dict[bytes, int], list[tuple[int, int, int]]]:
        """Return the bytes-to-id mapping of non-special tokens, and the ordered merges as (left, right, result) ids."""
        model = json.loads(self.definition)["model"]
        vocab = model["vocab"]
        byte_decoder = {
            code_point: byte for byte, code_point in BYTE_TO_CODE_POINT.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        non_special = (
            (token, token_id)
            for token, token_id in vocab.items()
            if token.encode() not in self.special
        )
        return {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in non_special
        }, merges

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning the pre-tokens as byte strings and the offset of each text's first pre-token.

        A pre-token is a special token, a contraction, a run of whitespace, or a run of one character class (letters,
        numbers or other) with an optional leading space. Merges never cross pre-token boundaries.
        """
        data, byte_offsets = flatten_binary_array(texts)
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        char_to_byte = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        special_spans = np.searchsorted(
            char_to_byte, self._find_special(data, byte_offsets)
        )

        hard_boundaries = np.zeros(len(code_points) + 1, bool)
        hard_boundaries[np.searchsorted(char_to_byte, byte_offsets)] = hard_boundaries[
            special_spans.ravel()
        ] = True
        split_mask = _cuts(code_points, self._kinds(code_points), hard_boundaries)
        for start, end in special_spans:
            split_mask[start + 1 : end] = False
        offsets = char_to_byte[split_mask]
        return to_binary_array(data, offsets), np.searchsorted(offsets, byte_offsets)

    def _find_special(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the byte spans of special tokens, using leftmost-longest matching within each text."""
        candidates = sorted(
            (token for token in self.special if token in data), key=len, reverse=True
        )
        pattern = re.compile(b"|".join(map(re.escape, candidates)))
        bounds = pairwise(offsets.tolist()) if candidates else ()
        spans = [
            match.span()
            for start, end in bounds
            for match in pattern.finditer(data, start, end)
        ]
        return np.array(spans, int).reshape(-1, 2)

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kind_of.take(code_points)
        if char_classes.all():
            return char_classes
        for code_point in np.unique(code_points[char_classes == UNSEEN]):
            self._kind_of[code_point] = _classify_character(chr(code_point))
        return self._kind_of.take(code_points)

    @cached_property
    def _kind_of(self) -> np.ndarray:
        return np.full(0x110000, UNSEEN, np.uint8)


def _classify_character(character: str) -> int:
    """Classify a character using the ``tokenizers`` pre-tokenizer, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return SPACE


def _cuts(
    code_points: np.ndarray, char_classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token start positions, plus the end of input. No rule looks across ``hard_boundaries``."""
    split_mask = hard_boundaries.copy()
    split_mask[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space.
    before_word = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~hard_boundaries[1:-1]
    )
    split_mask[:-2] |= before_word
    split_mask[1:-1] &= ~(before_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & split_mask[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        split_mask[matches + 1], split_mask[matches + 1 + len(suffix)] = False, True
    return split_mask


def _validate_byte_level_spec(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    is_supported = (
        model.get("type", "BPE") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not spec["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise UnsupportedVocabularyError(
            f"{path} is not a plain byte-level BPE vocabulary"
        )
