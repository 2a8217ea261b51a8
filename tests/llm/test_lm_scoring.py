"""Tests for lattice-based language model scoring against brute-force enumeration of segmentations."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cashweir.llm.byte_level import resolve_tokenizer_path
from cashweir.llm.lattice import Lattice, PieceVocabulary
from cashweir.llm.lm_scoring import PRIOR_PIECES, score_documents
from cashweir.llm.queries import PIECE_VOCABULARY, read_corpus_table
from cashweir.llm.selection import held_out
from tests.llm.texts import EDGE_CASE_ROWS, extract_words

SMALL_VOCABULARY = PieceVocabulary(
    {
        b" ": -2.5,
        b"a": -1.5,
        b"b": -2.1,
        b" a": -1.9,
        b"ab": -2.2,
        b"aba": -3.3,
        "é".encode(): -4.4,
    }
)


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    if not data:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces)
        if data.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(data[len(piece) :])
    ]


def test_forward_backward_matches_brute_force():
    words = [b"ababa", b"b", "aéz".encode(), b"aaaa"]
    counts = np.array([3, 1, 2, 5])
    lattice = Lattice(pa.array(words), SMALL_VOCABULARY)
    log_probabilities = np.log(SMALL_VOCABULARY.probabilities)
    likelihoods = []
    expected_counts = np.zeros(len(SMALL_VOCABULARY.pieces))
    for word, count in zip(words, counts):
        paths = enumerate_segmentations(b" " + word)
        weights = [SMALL_VOCABULARY.probabilities[path].prod() for path in paths]
        likelihoods.append(sum(weights))
        for path, weight in zip(paths, weights):
            np.add.at(expected_counts, path, count * weight / likelihoods[-1])
    assert lattice.log_likelihoods(log_probabilities) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(log_probabilities, counts) == pytest.approx(
        expected_counts
    )


def test_document_probability_sums_over_all_lattice_paths(table):
    rows = [(1, "Aba\n ab"), (2, None)]
    scores = dict(
        score_documents(table(rows), SMALL_VOCABULARY, lit(False), em_steps=0)
        .select("doc_id", "score")
        .collect()
    )
    end_prob = 3 / (2 + 2 + PRIOR_PIECES)
    text_prob = sum(
        (SMALL_VOCABULARY.probabilities[path] * (1 - end_prob)).prod()
        for path in enumerate_segmentations(b" aba ab")
    )
    assert scores == pytest.approx(
        {1: math.log10(text_prob * end_prob), 2: math.log10(end_prob)}
    )


@pytest.mark.parametrize(
    ("first_held_out", "common_terms"), [(6, 500_000), (6, 2), (0, 500_000)]
)
def test_unigram_baseline_on_edge_case_rows(table, first_held_out, common_terms):
    tokenized_docs = [
        (doc_id, [*extract_words(text), None]) for doc_id, text in EDGE_CASE_ROWS
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id is not None and doc_id < first_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    is_held_out = col("doc_id") >= first_held_out
    scored_rows = score_documents(
        table(EDGE_CASE_ROWS), SMALL_VOCABULARY, is_held_out, common_terms=common_terms
    ).collect()
    rows_by_key = {(row.doc_id, row.n_tokens): row for row in scored_rows}
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    for doc_id, tokens in tokenized_docs:
        row = rows_by_key[doc_id, len(tokens)]
        assert (row.n_known, row.train_tokens) == (
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
        )
        assert -math.inf < row.score < 0


def test_empty_input(table):
    assert score_documents(table([]), SMALL_VOCABULARY, lit(False)).collect() == []


def test_em_step_improves_held_out_likelihood(spark, larger_bank):
    docs_df = read_corpus_table(spark, larger_bank)
    vocabulary = PieceVocabulary.read(resolve_tokenizer_path(PIECE_VOCABULARY))
    score_before, score_after = (
        score_documents(docs_df, vocabulary, held_out(10), em_steps)
        .where("held_out")
        .agg(F.sum("score"))
        .first()[0]
        for em_steps in (0, 1)
    )
    assert 0.85 * score_before < score_after < 0
