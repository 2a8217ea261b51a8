"""Tests for plain PII against reference regexes and for the source offsets of obfuscated PII. All PII is synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cashweir.llm.pii import PII_KINDS, find_pii, mask_pii, find_plain_spans
from cashweir.llm.queries import personal_data_spans, read_corpus_table
from tests.llm.texts import EDGE_CASE_ROWS, sha256, to_sorted_tuples

FRAGMENTS = [
    *"@..+- ()_a0é",
    "b.c",
    "@x.y",
    "1.2",
    "256",
    "0000",
    "4111",
    "1111 1111 1111",
]
OBFUSCATED_PII = [
    ("email", "jane [at] example [dot] com"),
    ("email", "jane(AT)example(DOT)com"),
    ("email", "jane dot doe at mail dot example dot org"),
    ("email", "jane @ example.com"),
    ("email", "j\u0430ne\uff20ex\u0430mple\uff0ecom"),
    ("email", "jane\u200b@\u200bexample\u00ad.com"),
    ("email", "jane [\u0430t] example d\u043et com"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot 17"),
    ("card", "four one one one 1111 1111 one-one-one-One"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("phone", "plus one five five five zero one zero nine nine nine nine"),
    ("phone", "+49 drei null fünf fünf fünf null eins null eins"),
    ("phone", "+\u0661\u00a0555\u2011010\u20119999"),
]
NON_PII_TEXTS = [
    "Meet me at example.com at one, or two dot points later.",
    "We bought 3 @ 4.50 and one two three went at noon dot.",
    "Это обычный текст, 日本語。 Version 1.2.3 of 999.1.1.1 and 4111 1111 1111 1112.",
]


def luhn(number: str) -> bool:
    digits = [int(char) for char in re.findall("[0-9]", number)][::-1]
    checksum = sum(
        digit if position % 2 == 0 else digit * 2 - 9 * (digit > 4)
        for position, digit in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def find_spans_by_regex(text: str) -> list[tuple[int, int, int]]:
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        (r"[0-9]([\x20-]?[0-9])+", luhn),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 9 <= len(re.findall("[0-9]", candidate)) <= 15,
        ),
    ]
    matches = (
        (kind, match)
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    return sorted((match.start(), kind, match.end()) for kind, match in matches)


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
@settings(deadline=None, max_examples=1_500, database=None)
def test_plain_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert sorted(span[:3] for span in find_plain_spans(text)) == find_spans_by_regex(
        text
    )


def test_obfuscated_pii_spans_map_to_original_offsets(table):
    texts = [
        f"😀 two\u200b three: {pii_text}, bye" for _, pii_text in OBFUSCATED_PII
    ] + NON_PII_TEXTS
    spans_by_doc = dict(
        find_pii(table(enumerate(texts))).select("doc_id", "pii_spans").collect()
    )
    extracted = [
        [
            (span.kind, text[span.start : span.end], span.disguised)
            for span in spans_by_doc[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]
    assert extracted == [
        [(kind, pii_text, True)] for kind, pii_text in OBFUSCATED_PII
    ] + [[]] * len(NON_PII_TEXTS)


def test_masks_overlapping_and_adjacent_spans(table):
    expected = {
        "to j\u0430ne.doe@example.com.": "to [EMAIL].",
        "root@192.0.2.1 or 192.0.2.1": "[EMAIL] or [IP]",
        "+1 (555) 010-9999 4111111111111111 4111111111111111 192.0.2.1": "[PHONE] [CARD] [CARD] [IP]",
        "call +1 555 010 9999 one day": "call [PHONE] one day",
        "nothing here": None,
    }
    assert (
        dict(mask_pii(table(enumerate(expected))).select("text", "masked").collect())
        == expected
    )


def test_edge_case_rows_and_empty_input(table):
    assert to_sorted_tuples(
        find_pii(table(EDGE_CASE_ROWS)).select("doc_id", "pii_spans").collect()
    ) == to_sorted_tuples((row[0], []) for row in EDGE_CASE_ROWS)
    assert mask_pii(table([])).collect() == []


def test_masks_long_repetitive_text_in_linear_time(table):
    fragments = ["a", "7", "7.", "0", "@a", " at a", "one ", "+1 ", "\u200b"]
    texts = [fragment * 100_000 + ", jane@example.com" for fragment in fragments]
    assert all(
        row.masked.endswith(", [EMAIL]")
        for row in mask_pii(table(enumerate(texts))).collect()
    )


def test_pii_report_on_sample_corpus(spark, larger_bank):
    texts = dict(
        read_corpus_table(spark, larger_bank).select("doc_id", "text").collect()
    )
    report = personal_data_spans(spark, larger_bank).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = find_spans_by_regex(texts[row.doc_id])
        labels = [f"{PII_KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert list(row[1:5]) == [
            sum(span[1] == kind for span in spans) for kind in range(4)
        ]
        assert row.base_sha256 == sha256(",".join(labels))
        assert set(labels) <= set(row.spans.split(","))
