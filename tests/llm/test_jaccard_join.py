"""Check the trie-based Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashweir.llm import shingles
from cashweir.llm.components import connected_components
from cashweir.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from cashweir.llm.parcels import pack, unpack
from cashweir.llm.queries import near_duplicate_groups, read_corpus_table
from cashweir.llm.set_trie import SetTrie
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    generate_random_words,
    to_sorted_tuples,
    extract_words,
)


def brute_force_groups(rows, n=5, threshold=Fraction(3, 4)) -> list[tuple]:
    """Compare all pairs and return ``(doc_id, n_shingles, component_id, n_links)`` for each document."""
    sets = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            words = extract_words(text)
            sets[doc_id] |= {
                tuple(words[start : start + n])
                for start in range(max(len(words) - n + 1, bool(words)))
            }
    labels, link_counts = {doc_id: doc_id for doc_id in sets}, dict.fromkeys(sets, 0)
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= threshold * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            low, high = sorted((labels[left], labels[right]))
            labels = (
                labels
                if low == high
                else {
                    key: low if label == high else label
                    for key, label in labels.items()
                }
            )
    return to_sorted_tuples(
        (doc_id, len(sets[doc_id]), labels[doc_id], link_counts[doc_id])
        for doc_id in sets
    )


def collect_groups(groups_df) -> list[tuple]:
    return to_sorted_tuples(groups_df.drop("n_rows").collect())


def drop_link_counts(expected: list[tuple]) -> list[tuple]:
    return to_sorted_tuples(row[:3] for row in expected)


def make_near_duplicate_corpus(seed: int) -> list[tuple[int, str]]:
    """Generate a near-duplicate corpus with shuffled ids.

    It contains two large clusters that share a passage, exact duplicates, a chain of successive edits and
    unrelated texts.
    """
    rng = random.Random(seed)
    passage = generate_random_words(rng, 80)
    bases = [
        passage + generate_random_words(rng, 16),
        generate_random_words(rng, 16) + passage,
        generate_random_words(rng, 12),
        generate_random_words(rng, 40, vocabulary=2),
    ]
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 5))
        for base in bases
        for _ in range(45)
    ] + [bases[0]] * 60
    texts += [passage + generate_random_words(rng, 60) for _ in range(10)] + [
        generate_random_words(rng, 90)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 12), min_size=1), st.integers(0, 2)),
        min_size=2,
        max_size=14,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
    st.sampled_from([1, 23]),
)
@settings(deadline=None, max_examples=300, database=None)
def test_trie_finds_each_similar_pair_once(records, threshold, scale):
    sets = [
        {token * scale + offset for token in tokens for offset in range(scale)}
        for tokens, _ in records
    ]
    sizes = np.array(
        [len(tokens) + num_unshared for tokens, (_, num_unshared) in zip(sets, records)]
    )
    trie = SetTrie([np.array(sorted(tokens)) for tokens in sets], sizes, threshold)
    rows = np.arange(len(sets))
    expected = [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if (overlap := len(sets[left] & sets[right]))
        >= threshold * int(sizes[left] + sizes[right] - overlap)
    ]

    def find_pairs(*sides):
        return sorted(
            (min(row, match), max(row, match))
            for row, matches in trie.join(*sides)
            for match in matches
        )

    assert find_pairs(rows) == expected
    assert find_pairs(rows[::2], rows[1::2]) == [
        pair for pair in expected if sum(pair) % 2
    ]
    assert all(
        trie.first_common(left, np.array([right])) == min(sets[left] & sets[right])
        for left, right in expected
    )


def test_pack_unpack_round_trip():
    columns = np.array([[0, -1, 2**63 - 1, -(2**63)], [7, 7, 8, 9]])
    assert (unpack(pack(*columns), 2) == columns).all()


@pytest.mark.parametrize("tokens_per_chunk", [131_072, 1_024])
def test_groups_match_brute_force(table, tokens_per_chunk):
    rows = make_near_duplicate_corpus(seed=1)
    assert collect_groups(
        jaccard_groups(table(rows), tokens_per_chunk=tokens_per_chunk)
    ) == drop_link_counts(brute_force_groups(rows))


@pytest.mark.parametrize(("n", "threshold"), [(5, Fraction(3, 4)), (2, Fraction(1, 2))])
def test_every_link_is_counted_once(table, n, threshold):
    rows = make_near_duplicate_corpus(seed=2)
    groups_df = jaccard_groups(
        table(rows), n, float(threshold), count_links=True, tokens_per_chunk=4_096
    )
    assert collect_groups(groups_df) == brute_force_groups(rows, n, threshold)


def test_salting_hot_shingles_does_not_change_results(table, monkeypatch):
    monkeypatch.setattr(shingles, "PROBE_RATE", 3)
    rows = make_near_duplicate_corpus(seed=3)
    assert collect_groups(
        jaccard_groups(table(rows), count_links=True)
    ) == brute_force_groups(rows)


def test_similarity_threshold_is_inclusive(table):
    rows = [
        (1, "a b c d e f g"),
        (2, "A B C D E F G h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
        (5, "É"),
        (6, "é"),
    ]
    assert collect_groups(jaccard_groups(table(rows))) == [
        (1, 3, 1),
        (2, 4, 1),
        (3, 2, 3),
        (4, 3, 4),
        (5, 1, 5),
        (6, 1, 6),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [
            *EDGE_CASE_ROWS,
            (20, None),
            (21, "Short  TEXT"),
            (22, "short\ntext"),
            (23, EDGE_CASE_ROWS[8][1]),
        ],
        [],
    ],
)
def test_edge_case_rows_and_empty_input(table, rows):
    assert collect_groups(jaccard_groups(table(rows))) == drop_link_counts(
        brute_force_groups(rows)
    )


def test_deduplication_keeps_one_document_per_group(table):
    rows = [
        (2, "same text"),
        (1, "Same text"),
        (1, "Same text"),
        (3, "other"),
        (None, "other"),
        (4, None),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(table(rows))
    assert deduplicated_df.columns == table(rows).columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(rows[2:])


def test_sample_corpus_matches_brute_force(spark, larger_bank):
    rows = read_corpus_table(spark, larger_bank).select("doc_id", "text").collect()
    assert collect_groups(
        near_duplicate_groups(spark, larger_bank)
    ) == drop_link_counts(brute_force_groups(rows))


def test_long_path_is_one_component(spark):
    edges_df = spark.range(60).selectExpr("id", "id + 1 AS next")
    assert sorted(connected_components(edges_df).collect()) == [
        (node, 0) for node in range(1, 61)
    ]
