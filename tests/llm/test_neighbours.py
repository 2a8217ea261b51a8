"""Tests for Hilbert curve approximate nearest neighbour search against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from cashweir.llm import neighbours
from cashweir.llm.hilbert import hilbert_index
from cashweir.llm.neighbours import nearest_neighbours
from cashweir.llm.queries import embedding_neighbours, read_corpus_table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(results, vectors: np.ndarray, k: int = 20) -> float:
    """Check the result count and scores, then return recall@k. Assumes every 20th vector is a query."""
    ground_truth = set()
    for query_id in range(0, len(vectors), 20):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        ground_truth.update(
            (query_id, vec_id) for vec_id in np.argsort(-scores, kind="stable")[:k]
        )
    assert len(results) == len(ground_truth)
    assert all(
        row.score
        == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12)
        for row in results
    )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def search(table, vectors: np.ndarray, **options) -> list:
    vectors_df = table(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    return nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), **options
    ).collect()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_clustered_vectors_with_small_window(table):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(500, 32))[
        rng.integers(500, size=20_000)
    ] + 0.15 * rng.normal(size=(20_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert recall(search(table, vectors, window=40), vectors) >= 0.95


def test_recall_on_unclustered_unnormalised_vectors_with_adaptive_window(table):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(10_000, 48)) * rng.uniform(0.2, 3, size=(10_000, 1))
    assert recall(search(table, vectors), vectors) >= 0.9


def test_duplicate_vectors_break_ties_by_smallest_id(table, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TILE", 16)
    vectors = np.random.default_rng(3).normal(size=(3_000, 8))
    vectors[::2] = vectors[0]
    results = search(
        table, vectors / np.linalg.norm(vectors, axis=1, keepdims=True), k=3
    )
    assert {(row.rank, row.vec_id) for row in results if row.query_id} == {
        (1, 0),
        (2, 2),
        (3, 4),
    }
    assert len(results) == 3 * 150


def test_edge_case_rows(table):
    invalid_rows = [
        (10, None),
        (11, [0.0, 0.0]),
        (12, [1.0, None]),
        (13, [math.nan, 1.0]),
        (14, [-math.inf, 1.0]),
        (15, []),
        (None, [9.0, 9.0]),
    ]
    vectors_df = table(
        [
            (1, [1.0, 1.0]),
            (1, [1.0, 1.0]),
            (3, [2.0]),
            (2, [0.0, 2.0]),
            (4, [-1.0, 0.0]),
            (4, [-5.0, 0.0]),
            *invalid_rows,
        ],
        VECTORS_SCHEMA,
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert sorted(neighbours_df.collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_input_or_single_vector_returns_no_neighbours(table):
    single_df = table([(1, [1.0])], VECTORS_SCHEMA)
    empty_df = table([], VECTORS_SCHEMA)
    assert [
        nearest_neighbours(*inputs).collect()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [[], [], []]


def test_recall_on_sample_embeddings(spark, larger_bank):
    vectors = np.array(
        [
            row.embedding
            for row in read_corpus_table(spark, larger_bank, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    assert recall(embedding_neighbours(spark, larger_bank).collect(), vectors) >= 0.9
