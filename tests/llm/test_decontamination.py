"""Check winnowing-based contamination detection against a brute-force lookup of every window."""

import random

import pytest

from cashweir.llm import decontamination
from cashweir.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    generate_random_words,
    to_sorted_tuples,
    extract_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(rows, items, window=10) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = extract_words(text, WORD_PATTERN)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    results = []
    for doc_id, text in rows:
        words = extract_words(text, WORD_PATTERN)
        matched_positions = set()
        item_ids = set()
        for width in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - width + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    item_ids |= matched_ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(item_ids),
                bool(matched_positions),
            )
        )
    return to_sorted_tuples(results)


def collect_contamination(*args, **kwargs) -> list[tuple]:
    return to_sorted_tuples(
        find_contamination(*args, **kwargs).drop("text_hash", "spans").collect()
    )


def make_contaminated_corpus(vocab_size: int) -> tuple[list, list]:
    """Generate benchmark items from one word up, and documents with excerpts just above or below the match length."""
    rng = random.Random(vocab_size)
    items = [generate_random_words(rng, length) for length in range(1, 10)] + [
        generate_random_words(rng, 25, vocab_size) for _ in range(12)
    ]
    texts = []
    for _ in range(150):
        start = rng.choice([0, rng.randrange(12)])
        excerpt = rng.choice(items)[start : start + rng.randint(7, 13)]
        texts.append(
            [
                *generate_random_words(rng, rng.randint(0, 15), vocab_size),
                *excerpt,
                *generate_random_words(rng, rng.randint(0, 3)),
            ]
        )
    return list(enumerate(", ".join(text).upper() for text in texts)), list(
        enumerate(map(" ".join, items))
    )


@pytest.mark.parametrize(("vocabulary", "gram"), [(5_000, 5), (2, 5), (3, 1), (3, 10)])
def test_every_shared_window_is_found(table, vocabulary, gram):
    rows, items = make_contaminated_corpus(vocabulary)
    assert collect_contamination(
        table(rows), table(items, ITEMS_SCHEMA), gram=gram
    ) == brute_force_contamination(rows, items)


def test_saturated_filter_does_not_change_results(table, monkeypatch):
    monkeypatch.setattr(decontamination, "FILTER_WORDS", 1)
    rows, items = make_contaminated_corpus(50)
    assert collect_contamination(
        table(rows), table(items, ITEMS_SCHEMA)
    ) == brute_force_contamination(rows, items)


def test_spans_merge_overlapping_windows(table):
    rows = [(1, "x a b c d y a b c. Q"), (2, "a b"), (3, "c d")]
    spans_df = find_contamination(
        table(rows),
        table([(7, "A, b; c d!"), (8, "q")], ITEMS_SCHEMA),
        window=3,
        gram=2,
    )
    assert dict(spans_df.select("doc_id", "spans").collect()) == {
        1: [(1, 5), (6, 10)],
        2: [],
        3: [],
    }


@pytest.mark.parametrize(
    ("rows", "items"),
    [(EDGE_CASE_ROWS, EDGE_CASE_ROWS), (EDGE_CASE_ROWS, []), ([], EDGE_CASE_ROWS)],
)
def test_edge_case_rows_and_empty_input(table, rows, items):
    assert collect_contamination(
        table(rows), table(items, ITEMS_SCHEMA)
    ) == brute_force_contamination(rows, items)


def test_rows_are_dropped_by_text_not_doc_id(table):
    clean_rows = [(1, "harmless"), (None, "harmless"), (2, None), (2, None)]
    docs_df = table([*clean_rows, (1, "the secret answer"), (None, "Secret answer.")])
    clean_df = drop_contaminated(docs_df, table([(1, "secret answer")], ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert to_sorted_tuples(
        clean_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(clean_rows)
