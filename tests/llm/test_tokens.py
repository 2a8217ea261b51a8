"""Tests for pre-tokenization, token counts and the trie encoder against the reference tokenizer libraries."""

import random
from collections.abc import Callable
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cashweir.llm import bpe
from cashweir.llm.byte_level import ByteLevelVocabulary, resolve_tokenizer_path
from cashweir.llm.piece_counters import PieceCounter, load_piece_counter
from cashweir.llm.queries import bpe_round_trip, read_corpus_table, token_counts
from cashweir.llm.token_counts import count_tokens
from tests.llm.texts import EDGE_CASE_ROWS, sha256, to_sorted_tuples

FRAGMENTS = [
    *"'' \n\t\u00a0strevmldaS10!.=é日😀",
    "  ",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    " the",
    "ing",
    "aaa",
]
NORMALISED_FRAGMENTS = [
    *FRAGMENTS,
    "<|startoftext|>",
    "<|STARTofTEXT|>",
    "<|ENDofTEXT|>",
    "<s>",
    "\u2581",
    "e\u0301",
]
OTHER_VOCABULARIES = ["word_bpe_49k.json", "piece_bpe_32k.model"]


@pytest.fixture(scope="module")
def codec(vocabulary_path) -> bpe.Codec:
    return bpe.Codec(ByteLevelVocabulary(vocabulary_path))


def get_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@cache
def counter_and_library(name: str) -> tuple[PieceCounter, Callable[[str], list[int]]]:
    path = resolve_tokenizer_path(name)
    if name.endswith(".model"):
        return load_piece_counter(path), SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return load_piece_counter(path), lambda text: get_token_ids(tokenizer, text)


@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
@settings(deadline=None, max_examples=600, database=None)
def test_encoding_matches_reference_and_round_trips(codec, library_tokenizer, texts):
    (ids,) = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [get_token_ids(library_tokenizer, text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_encoding_concatenated_tokens_matches_reference(codec, library_tokenizer):
    rng = random.Random(1)
    texts = [
        library_tokenizer.decode(rng.choices(range(50_256), k=40)).replace(" ", "")
        for _ in range(1_000)
    ]
    encoded = [
        ids for batch in codec.encode(pa.array(texts)) for ids in batch.to_pylist()
    ]
    assert encoded == [get_token_ids(library_tokenizer, text) for text in texts]


def test_edge_case_rows_round_trip(table, vocabulary_path, library_tokenizer):
    decoded_df = bpe.decode(
        bpe.encode(table(EDGE_CASE_ROWS), vocabulary_path), vocabulary_path
    )
    expected = [
        (doc_id, get_token_ids(library_tokenizer, text), text or "", "own")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(
        decoded_df.select("doc_id", "token_ids", "decoded", "row").collect()
    ) == to_sorted_tuples(expected)


def test_decoding_invalid_id_sequences_matches_reference(
    table, vocabulary_path, library_tokenizer
):
    rng = random.Random(2)
    rows = [(row_id, rng.choices(range(256), k=12)) for row_id in range(200)]
    input_df = table(
        [*rows, (-1, None), (-2, [64, None, 10**6, 65])], "id long, ids array<int>"
    )
    decoded_df = bpe.decode(
        input_df.withColumn("token_ids", input_df.ids), vocabulary_path
    )
    decoded_by_id = dict(decoded_df.select("id", "decoded").collect())
    assert (decoded_by_id.pop(-1), decoded_by_id.pop(-2)) == ("", "ab")
    assert decoded_by_id == {
        row_id: library_tokenizer.decode(ids) for row_id, ids in rows
    }


@pytest.mark.parametrize("common_terms", [0, 10, 500_000])
def test_token_counts_are_independent_of_broadcast_size(
    table, vocabulary_path, library_tokenizer, common_terms
):
    counts_df = count_tokens(
        table(EDGE_CASE_ROWS), vocabulary_path, common_terms
    ).select("doc_id", "n_bytes", "n_tokens")
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(get_token_ids(library_tokenizer, text)),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(counts_df.collect()) == to_sorted_tuples(expected)


@pytest.mark.parametrize("name", OTHER_VOCABULARIES)
@given(
    text=st.text()
    | st.lists(st.sampled_from(NORMALISED_FRAGMENTS), max_size=25).map("".join)
)
@settings(deadline=None, max_examples=600, database=None)
def test_pretoken_piece_counts_sum_to_reference_token_count(name, text):
    counter, encode = counter_and_library(name)
    pretokens, _ = counter.split(pa.array([text]))
    assert sum(map(counter.count, pretokens.to_pylist())) == len(encode(text))


@pytest.mark.parametrize("name", OTHER_VOCABULARIES)
def test_edge_case_token_counts_with_other_vocabulary_types(table, name):
    _, encode = counter_and_library(name)
    counts_df = count_tokens(
        table(EDGE_CASE_ROWS), resolve_tokenizer_path(name), common_terms=10
    ).select("doc_id", "n_tokens")
    assert to_sorted_tuples(counts_df.collect()) == to_sorted_tuples(
        (doc_id, len(encode(text or ""))) for doc_id, text in EDGE_CASE_ROWS
    )


def test_empty_input(table, vocabulary_path):
    assert count_tokens(table([]), vocabulary_path).collect() == []
    assert bpe.round_trip(table([]), vocabulary_path).collect() == []


def test_encoder_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteLevelVocabulary(resolve_tokenizer_path("word_bpe_49k.json"))


def test_token_reports_on_sample_corpus(spark, larger_bank, library_tokenizer):
    texts = dict(
        read_corpus_table(spark, larger_bank).select("doc_id", "text").collect()
    )
    expected_ids = {
        doc_id: get_token_ids(library_tokenizer, text) for doc_id, text in texts.items()
    }
    assert to_sorted_tuples(
        token_counts(spark, larger_bank).drop("n_pretokens").collect()
    ) == to_sorted_tuples(
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 512)
        for doc_id, ids in expected_ids.items()
    )
    assert to_sorted_tuples(
        bpe_round_trip(spark, larger_bank).collect()
    ) == to_sorted_tuples(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in expected_ids.items()
    )
