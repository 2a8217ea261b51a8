"""Detect and mask plain or obfuscated email addresses, IP addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cashweir.llm.deobfuscation import OBFUSCATION_PATTERN, DIGITS, NormalisedText
from cashweir.llm.workers import map_text_column

PII_KINDS = ("email", "ip", "card", "phone")

# PII patterns. Emails are matched from their domain, and IP addresses only from the start of a number, since trying
# every start position in a long run of letters or digits would take quadratic time.
LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CARD_DIGITS = range(12, 20)
PHONE_DIGITS = range(9, 16)

SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)
SPANS_SCHEMA = pa.schema({"pii_spans": pa.list_(SPAN_TYPE)})
MASKED_SCHEMA = pa.schema({"masked": pa.string()})


class Span(NamedTuple):
    """A PII match as code point offsets, end exclusive. Spans sort by start, then in ``PII_KINDS`` order."""

    start: int
    kind: int
    end: int
    disguised: bool = False


def find_pii(docs: DataFrame) -> DataFrame:
    """Add ``pii_spans``: the kind, start and end of every PII match in the full ``text``, sorted by position.

    The first pass scans the raw text for leftmost matches that do not overlap within a kind. The second pass scans
    again after normalising homoglyphs, spelled-out digits, "at" and "dot". Additional matches are mapped back to
    their original offsets and flagged as ``disguised``; they never replace a plain span.

    Null or empty text has no spans. All rows and columns are preserved, but an existing ``pii_spans`` is overwritten.
    """
    return map_text_column(docs, _find_spans_batch, SPANS_SCHEMA)


def mask_pii(docs: DataFrame) -> DataFrame:
    """Add ``masked``: the ``text`` with each :func:`find_pii` span replaced by a placeholder such as ``[EMAIL]``.

    Overlapping spans share one placeholder. The result is null when there is nothing to mask, including for null text.
    All rows and columns are preserved, but an existing ``masked`` is overwritten.
    """
    return map_text_column(docs, _mask_batch, MASKED_SCHEMA)


def find_plain_spans(text: str) -> list[Span]:
    """Return the spans of PII that is written in a standard format and passes validation."""
    offsets_by_kind = (
        _find_email_spans(text),
        (
            match.span()
            for match in IP_PATTERN.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        (
            match.span()
            for match in CARD_PATTERN.finditer(text)
            if _is_valid_card_number(_extract_digits(match[0]))
        ),
        (
            match.span()
            for match in PHONE_PATTERN.finditer(text)
            if len(_extract_digits(match[0])) in PHONE_DIGITS
        ),
    )
    return [
        Span(start, kind, end)
        for kind, offsets in enumerate(offsets_by_kind)
        for start, end in offsets
    ]


def find_obfuscated_spans(text: str, plain_spans: Collection[Span]) -> Iterator[Span]:
    """Yield spans found after normalisation that are not in ``plain_spans``, with offsets into the original text."""
    normalised = NormalisedText(text)
    if normalised.text == text:
        return
    for start, kind, end, _ in find_plain_spans(normalised.text):
        # Require the domain to end in two letters, so that "3 @ 4.50" is not matched as an email.
        if PII_KINDS[kind] == "email" and not normalised.text[end - 2 : end].isalpha():
            continue
        start, end = normalised.source_span(start, end)
        # A digit word such as "one" or "un" after an already complete number is not part of that number.
        number, _, last_word = text[start:end].rpartition(" ")
        candidate_ends = (
            [end, start + len(number)] if last_word.lower() in DIGITS else [end]
        )
        if not any(
            Span(start, kind, candidate_end) in plain_spans
            for candidate_end in candidate_ends
        ):
            yield Span(start, kind, end, disguised=True)


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder for its kind. ``spans`` must be sorted."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{PII_KINDS[span.kind].upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _scan(texts: pa.Array) -> Iterator[list[Span]]:
    """Yield each text's spans. Two vectorised regex prefilters skip the Python scan for texts that cannot match."""
    plain_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    obfuscated_mask = pc.match_substring_regex(texts, OBFUSCATION_PATTERN).to_pylist()
    for text, maybe_plain, maybe_obfuscated in zip(texts, plain_mask, obfuscated_mask):
        spans = find_plain_spans(text.as_py()) if maybe_plain else []
        if maybe_obfuscated:
            spans += find_obfuscated_spans(text.as_py(), set(spans))
        yield sorted(spans)


def _find_spans_batch(texts: pa.Array) -> Iterator[list]:
    yield [
        [
            [
                (PII_KINDS[span.kind], span.start, span.end, span.disguised)
                for span in spans
            ]
            for spans in _scan(texts)
        ]
    ]


def _mask_batch(texts: pa.Array) -> Iterator[list]:
    yield [
        [
            mask_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, _scan(texts))
        ]
    ]


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    search_start = 0
    for domain in DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(LOCAL_PART_CHARACTERS)
        )
        has_local_part = start < domain.start()
        if has_local_part:
            yield start, domain.end()
        search_start = domain.end() if has_local_part else domain.start()


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]


def _is_octet(part: str) -> bool:
    significant_digits = part.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _is_valid_card_number(digits: list[int]) -> bool:
    """Return whether the number has a valid length and passes the Luhn checksum."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return len(digits) in CARD_DIGITS and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
