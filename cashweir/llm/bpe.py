"""Byte-pair encoding (BPE) using a depth-first traversal of a trie of distinct words, and the matching decoder.

Removing the last token from a BPE encoding gives the encoding of the remaining prefix. Each prefix therefore only
needs to store its last token: the unique vocabulary entry that is a suffix of the prefix and would not have merged
with the preceding token. Words with a common prefix reuse this state, which avoids the usual merge loop.

Each task builds a trie from its own blocks of text, so no shuffle is required.
"""

from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cashweir.llm.arrays import flatten_binary_array, to_list_array, lengths_to_offsets
from cashweir.llm.byte_level import ByteLevelVocabulary
from cashweir.llm.workers import (
    block_slices,
    prepare_session,
    slices_by_size,
    map_text_column,
)

# Maximum bytes of input text per trie, and per chunk when pre-tokenizing or assembling the output.
TRIE_BYTES = 16 << 20
STEP_BYTES = 1 << 20

PAIR_CACHE_SIZE = 340_000
IDS_PER_BATCH = 1 << 19

ENCODED_SCHEMA = pa.schema({"token_ids": pa.list_(pa.int32())})
ROUND_TRIP_SCHEMA = ENCODED_SCHEMA.append(pa.field("decoded", pa.string()))


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode the full ``text`` into ``token_ids``, matching the ``tokenizers`` library for this byte-level vocabulary.

    Special tokens in the text are mapped to their ids, but none are inserted. Null text produces an empty list.
    All rows and columns are preserved, except that an existing ``token_ids`` column is replaced.
    """
    return map_text_column(
        docs,
        partial(_encode, _broadcast_codec(docs, vocabulary_path)),
        ENCODED_SCHEMA,
        TRIE_BYTES,
    )


def decode(df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    Invalid UTF-8 is replaced with U+FFFD, null and unknown ids are skipped, and a null list decodes to an empty string.
    All rows and columns are preserved, except that an existing ``decoded`` column is replaced.
    """
    codec = _broadcast_codec(df, vocabulary_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for block in slices_by_size(_lengths(ids), IDS_PER_BATCH):
                yield codec.value.decode(ids[block])

    prepare_session(df.sparkSession)
    return df.withColumn("decoded", arrow_udf(decode_batches, "string")("token_ids"))


def round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Apply :func:`encode` followed by :func:`decode` in a single pass through the Python workers."""
    return map_text_column(
        docs,
        partial(_round_trip, _broadcast_codec(docs, vocabulary_path)),
        ROUND_TRIP_SCHEMA,
        TRIE_BYTES,
    )


def _broadcast_codec(df: DataFrame, vocabulary_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        Codec(ByteLevelVocabulary(vocabulary_path))
    )


def _encode(codec: Broadcast, texts: pa.Array) -> Iterator[list[pa.Array]]:
    return ([ids] for ids in codec.value.encode(texts))


def _round_trip(codec: Broadcast, texts: pa.Array) -> Iterator[list[pa.Array]]:
    return ([ids, codec.value.decode(ids)] for ids in codec.value.encode(texts))


def _lengths(ids: pa.Array) -> np.ndarray:
    return pc.list_value_length(ids).fill_null(0).to_numpy()


class Codec:
    """BPE encoder and decoder for Arrow arrays. Lookup tables are built lazily, once per Python worker."""

    def __init__(self, vocabulary: ByteLevelVocabulary) -> None:
        self._vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield chunks in input order, with one list of token ids per text."""
        dictionaries, indices, offsets = zip(
            *(self._split(texts[chunk]) for chunk in block_slices(texts, STEP_BYTES))
        )
        merged = pa.concat_arrays(dictionaries).dictionary_encode()
        sort_order = pc.sort_indices(merged.dictionary).to_numpy()
        sorted_words = merged.dictionary.take(sort_order)
        words = (
            w
            for chunk in block_slices(sorted_words, STEP_BYTES // 16)
            for w in sorted_words[chunk].to_pylist()
        )
        encodings = self._walker.walk(words).take(np.argsort(sort_order))
        for start, codes, text_offsets in zip(
            lengths_to_offsets([len(d) for d in dictionaries]), indices, offsets
        ):
            encoded_words = encodings.take(merged.indices[start:].take(codes))
            yield to_list_array(
                lengths_to_offsets(_lengths(encoded_words))[text_offsets],
                encoded_words.flatten(),
            )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids into a string."""
        empty_id = len(self._pieces) - 1
        flat = ids.flatten().fill_null(-1).to_numpy()
        data, offsets = flatten_binary_array(
            self._pieces.take(np.where((flat < 0) | (flat > empty_id), empty_id, flat))
        )
        bounds = pairwise(offsets[lengths_to_offsets(_lengths(ids))].tolist())
        return pa.array(
            [data[start:end].decode(errors="replace") for start, end in bounds],
            pa.string(),
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return the distinct words, each word's dictionary index, and the offset of each text's first word."""
        words, offsets = self._vocabulary.split(texts)
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices, offsets

    @cached_property
    def _walker(self) -> "_TrieWalker":
        return _TrieWalker(
            *self._vocabulary.tokens_and_merges(), self._vocabulary.special
        )

    @cached_property
    def _pieces(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for null and out-of-range ids."""
        tokens, _ = self._vocabulary.tokens_and_merges()
        id_to_piece = {
            token: piece for piece, token in (tokens | self._vocabulary.special).items()
        }
        return pa.array(
            [id_to_piece.get(token, b"") for token in range(max(id_to_piece) + 2)],
            pa.binary(),
        )


class _TrieWalker:
    """Encodes sorted words. Sort order matches the trie's depth-first order, so only the current path is stored."""

    def __init__(
        self,
        tokens: dict[bytes, int],
        merges: list[tuple[int, int, int]],
        special: dict[bytes, int],
    ) -> None:
        self._special = special
        self._size = max(tokens.values()) + 1
        self._lengths = [0] * self._size
        for piece, token in tokens.items():
            self._lengths[token] = len(piece)
        self._ranks = {
            left * self._size + right: rank
            for rank, (left, right, _) in enumerate(merges)
        }
        self._known_pairs: dict[int, bool] = {}

        # Map each token to its merge (rank, left, right). A token whose parts are never adjacent is unreachable.
        self._origins = {tokens[bytes([byte])]: (-1, -1, -1) for byte in range(256)}
        seen_tokens = set(self._origins)
        for rank, (left, right, token) in enumerate(merges):
            if left not in seen_tokens or right not in seen_tokens:
                raise ValueError(
                    "the merges are not in the order in which they were learned"
                )
            seen_tokens.add(token)
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right, rank)
            ):
                self._origins.setdefault(token, (rank, left, right))

        # Map each token prefix to the tokens that are suffixes of it, longest first.
        reachable = {
            piece: token for piece, token in tokens.items() if token in self._origins
        }
        self._endings = {
            prefix: tuple(
                reachable[prefix[start:]]
                for start in range(len(prefix))
                if prefix[start:] in reachable
            )
            for prefix in {
                piece[:end] for piece in reachable for end in range(1, len(piece) + 1)
            }
        }

    def walk(self, words: Iterable[bytes]) -> pa.Array:
        """Return one list of token ids per word."""
        suffix_tokens = self._endings
        lengths = self._lengths
        pair_cache = self._known_pairs
        vocab_size = self._size
        ids, offsets = array("i"), array("i", [0])
        # State per trie depth: the last token, and the start of the longest suffix that is also a token prefix.
        path, last_tokens, suffix_starts = b"", [-1], [0]
        for word in words:
            if word in self._special:
                ids.append(self._special[word])
                offsets.append(len(ids))
                continue
            if len(pair_cache) > PAIR_CACHE_SIZE:
                pair_cache.clear()
            depth = 0
            for word_byte, path_byte in zip(word, path):
                if word_byte != path_byte:
                    break
                depth += 1
            del last_tokens[depth + 1 :], suffix_starts[depth + 1 :]
            path, start = word, suffix_starts[depth]

            for end in range(depth + 1, len(word) + 1):
                while (candidates := suffix_tokens.get(word[start:end])) is None:
                    start += 1
                for token in candidates:
                    prev_token = last_tokens[end - lengths[token]]
                    if prev_token < 0:
                        break
                    pair_key = prev_token * vocab_size + token
                    if (is_valid_pair := pair_cache.get(pair_key)) is None:
                        is_valid_pair = pair_cache[pair_key] = self._stay_apart(
                            prev_token, token, len(self._ranks)
                        )
                    if is_valid_pair:
                        break
                last_tokens.append(token)
                suffix_starts.append(start)

            reversed_ids, end = [], len(word)
            while end:
                reversed_ids.append(token := last_tokens[end])
                end -= lengths[token]
            ids.fromlist(reversed_ids[::-1])
            offsets.append(len(ids))
        return to_list_array(np.array(offsets), pa.array(np.array(ids, np.int32)))

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge with a rank below ``rank_limit`` crosses the boundary between two adjacent tokens.

        The merges that produced the tokens are undone in reverse order. When ranks tie, the left merge applies first.
        """
        while self._ranks.get(left * self._size + right, rank_limit) >= rank_limit:
            left_rank, _, left_inner = self._origins[left]
            right_rank, right_inner, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_inner, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_inner, right_rank + 1
            else:
                return True
        return False
