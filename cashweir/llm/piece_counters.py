"""Piece counters for each vocabulary format, which split texts into independent pre-tokens and count their pieces."""

import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cashweir.llm.arrays import lengths_to_offsets
from cashweir.llm.byte_level import (
    BYTE_TO_CODE_POINT,
    ByteLevelVocabulary,
    UnsupportedVocabularyError,
)
from cashweir.llm.lattice import WORD_BOUNDARY_MARKER

# Every added token counts as one piece, so they share a sentinel pre-token. This byte never occurs in UTF-8 text.
ADDED_TOKEN = b"\xff"

MARKED_WORD_PATTERN = re.compile(
    f"{WORD_BOUNDARY_MARKER}*+[^{WORD_BOUNDARY_MARKER}]+|{WORD_BOUNDARY_MARKER}+"
)

# A SentencePiece model is a protobuf message, in which later fields override earlier ones. These bytes encode
# normalizer_spec { add_dummy_prefix: false, remove_extra_whitespaces: false }.
KEEP_SPACES = b"\x1a\x04\x18\x00\x20\x00"


class PieceCounter(Protocol):
    """Counts subword pieces for a vocabulary. Loaded on the driver and broadcast to executors."""

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens as byte strings, and the offset of each text's first pre-token."""

    def count(self, pretoken: bytes) -> int:
        """Return the number of pieces in a pre-token, which is independent of its context."""


def load_piece_counter(path: str) -> PieceCounter:
    """Load a counter from a SentencePiece ``.model`` file or a ``tokenizers`` JSON file."""
    if path.endswith(".model"):
        return SentencePieceCounter(path)
    try:
        return ByteLevelCounter(ByteLevelVocabulary(path))
    except UnsupportedVocabularyError:
        return NormalisingCounter(path)


class ByteLevelCounter:
    """Piece counter for plain byte-level BPE. Pre-tokenizes a whole block of texts at a time."""

    def __init__(self, vocabulary: ByteLevelVocabulary) -> None:
        self._vocabulary = vocabulary

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return self._vocabulary.split(texts)

    def count(self, pretoken: bytes) -> int:
        if pretoken in self._vocabulary.special:
            return 1
        return len(
            self._tokenizer.model.tokenize(
                pretoken.decode("latin-1").translate(BYTE_TO_CODE_POINT)
            )
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._vocabulary.definition)


class NormalisingCounter:
    """Fallback counter for other JSON tokenizers. Applies their normaliser and pre-tokenizer to each text.

    Raises ``ValueError`` if an added token is context-dependent (``single_word``, ``lstrip`` or ``rstrip``).
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.single_word or token.lstrip or token.rstrip for token in added_tokens
        ):
            raise ValueError(
                f"{path} has added tokens that depend on the text around them"
            )
        self._as_written = _longest_match_pattern(
            token.content for token in added_tokens if not token.normalized
        )
        self._as_normalised = _longest_match_pattern(
            self._normalise(token.content) for token in added_tokens if token.normalized
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return _flatten_with_offsets(
            [list(self._pretokens(text)) for text in texts.to_pylist()]
        )

    def count(self, pretoken: bytes) -> int:
        return (
            1
            if pretoken == ADDED_TOKEN
            else len(self._tokenizer.model.tokenize(pretoken.decode()))
        )

    def _pretokens(self, text: str) -> Iterator[bytes]:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalised = map(self._normalise, self._as_written.split(text))
        for index, segment in enumerate(
            chain.from_iterable(map(self._as_normalised.split, normalised))
        ):
            if index:
                yield ADDED_TOKEN
            words = (
                [word for word, _ in pre_tokenizer.pre_tokenize_str(segment)]
                if pre_tokenizer is not None
                else [segment]
            )
            yield from (word.encode() for word in words if word)

    def _normalise(self, text: str) -> str:
        normaliser = self._tokenizer.normalizer
        return text if normaliser is None else normaliser.normalize_str(text)


class SentencePieceCounter:
    """Piece counter for SentencePiece models. Each pre-token is a normalised word with its leading spaces.

    Raises ``ValueError`` if any piece spans a word boundary.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_bytes()
        self._of_texts = SentencePieceProcessor(model_proto=self._definition)
        pieces = map(self._of_texts.id_to_piece, range(len(self._of_texts)))
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        ):
            raise ValueError(f"{path} has pieces that span words")

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return _flatten_with_offsets(
            [
                MARKED_WORD_PATTERN.findall(self._of_texts.normalize(text))
                for text in texts.to_pylist()
            ]
        )

    def count(self, pretoken: bytes) -> int:
        return len(self._of_words.encode(pretoken.decode()))

    @cached_property
    def _of_words(self) -> SentencePieceProcessor:
        """A processor for the same model, configured to preserve whitespace when encoding single words."""
        return SentencePieceProcessor(model_proto=self._definition + KEEP_SPACES)


def _longest_match_pattern(tokens: Iterable[str]) -> re.Pattern:
    """Compile a regex that matches the longest token at a position, or never matches if ``tokens`` is empty."""
    return re.compile(
        "|".join(map(re.escape, sorted(tokens, key=len, reverse=True))) or "(?!)"
    )


def _flatten_with_offsets(pretoken_lists: list[list]) -> tuple[pa.Array, np.ndarray]:
    return pa.array(
        list(chain.from_iterable(pretoken_lists)), pa.binary()
    ), lengths_to_offsets([len(pretokens) for pretokens in pretoken_lists])
