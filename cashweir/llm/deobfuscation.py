"""A transducer pipeline that reverses common identifier obfuscations and tracks offsets into the original text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
CONFUSABLES = {
    "a": "аα",
    "c": "с",
    "d": "ԁ",
    "e": "е",
    "h": "һ",
    "i": "іι",
    "j": "ј",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "v": "ν",
    "x": "х",
    "y": "у",
    "A": "АΑ",
    "B": "ВΒ",
    "C": "С",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "Υ",
    "Z": "Ζ",
}

# The digits from zero to nine in English, French, German and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {
    name: str(value)
    for names in DIGIT_NAMES
    for value, name in enumerate(names.split())
}

REGEX_FLAGS = re.ASCII | re.IGNORECASE


class _HomoglyphTable(dict):
    """A lazily populated ``str.translate`` table mapping each character to its single ASCII equivalent, if any."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        by_category = {"Zs": " ", "Pd": "-", "Nd": str(unicodedata.digit(character, 0))}
        normalised = by_category.get(
            unicodedata.category(character)
        ) or unicodedata.normalize("NFKC", character)
        self[code_point] = (
            normalised if len(normalised) == 1 and normalised.isascii() else character
        )
        return self[code_point]


HOMOGLYPHS = _HomoglyphTable(
    {ord(glyph): letter for letter, glyphs in CONFUSABLES.items() for glyph in glyphs}
)


@dataclass
class Alignment:
    """The output and input spans of a transducer's length-changing edits."""

    starts: list[int] = field(default_factory=list)
    edits: list[tuple[int, int, int]] = field(default_factory=list)

    def source_of(self, position: int) -> tuple[int, int]:
        """Return the input span that produced the output character at ``position``."""
        index = bisect_right(self.starts, position) - 1
        end, source_start, source_end = self.edits[index] if index >= 0 else (0, 0, 0)
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


@dataclass
class Transducer:
    """Rewrites each ``target`` match within each match of ``context``, which must also be a valid RE2 pattern."""

    context: str
    rewrite: Callable[[str], str]
    target: str = ".+"

    def apply(self, text: str) -> tuple[str, Alignment]:
        """Return the rewritten text and its alignment with the input ``text``."""
        context, target = self._patterns
        output = []
        alignment = Alignment()
        cursor = 0
        length_delta = 0
        for region in context.finditer(text):
            for match in target.finditer(region[0]):
                start = region.start() + match.start()
                end = region.start() + match.end()
                replacement = self.rewrite(match[0])
                output += text[cursor:start], replacement
                if len(replacement) != end - start:
                    alignment.starts.append(start + length_delta)
                    alignment.edits.append(
                        (start + length_delta + len(replacement), start, end)
                    )
                cursor = end
                length_delta = length_delta + len(replacement) - (end - start)
        return "".join([*output, text[cursor:]]), alignment

    @cached_property
    def _patterns(self) -> tuple[re.Pattern, re.Pattern]:
        return re.compile(self.context, REGEX_FLAGS), re.compile(
            self.target, REGEX_FLAGS
        )


def _bracketed_pattern(word: str, symbol: str) -> str:
    return rf" ?[\[({{<] ?(?:{word}|{symbol}) ?[\])}}>] ?|_{word}_"


_LABEL = "[a-z0-9-]+"
_AT = rf"(?:{_bracketed_pattern('at', '@')}| @ )"
_DOT = rf"(?:{_bracketed_pattern('dot', '[.]')}| dot )"
_DIGIT_NAME = f"(?:{'|'.join(DIGITS)})"
_NUMBER = rf"(?:{_DIGIT_NAME}|[0-9]+)\b"

TRANSDUCERS = (
    # Strip soft hyphens, zero-width characters and bidirectional marks.
    Transducer("[\u00ad\u200b-\u200f\u202a-\u202e\u2060\ufeff]+", lambda _: ""),
    # Map homoglyphs to ASCII. Accented Latin letters are legitimate spelling, so they are preserved.
    Transducer("[^\\x00-\\x7f\u00c0-\u024f]+", lambda text: text.translate(HOMOGLYPHS)),
    # A bare "at" is a common word, so only replace it before a domain with an obfuscated dot.
    Transducer(
        rf"{_AT}| at {_LABEL}(?:\.{_LABEL})*{_DOT}",
        lambda _: "@",
        target=rf"^(?:{_AT}| at )",
    ),
    Transducer(_DOT, lambda _: "."),
    # Only convert a spelled-out digit when it is adjacent to another number.
    Transducer(
        rf"\b(?:plus )?{_NUMBER}(?:[ .()-]+{_NUMBER})+",
        lambda text: DIGITS.get(text.rstrip(" -").lower(), "+"),
        target=rf"plus |{_DIGIT_NAME}\b(?:[ -](?={_DIGIT_NAME}))?",
    ),
    # Delimit adjacent numbers so they are not parsed as a single number that is too long.
    Transducer(
        "[0-9][0-9 .]{8,}",
        lambda _: ";",
        target=r" (?=[0-9]{12}|(?:[0-9]{1,3}\.){3}[0-9])|(?<=[0-9]{12}) ",
    ),
)

# Text that does not match this pattern is left unchanged by every transducer.
OBFUSCATION_PATTERN = "|".join(
    f"(?i:{transducer.context})" for transducer in TRANSDUCERS
)


class NormalisedText:
    """Deobfuscated ``text`` with an offset mapping back to the original."""

    def __init__(self, original: str) -> None:
        self.text, self._alignments = original, []
        for transducer in TRANSDUCERS:
            self.text, alignment = transducer.apply(self.text)
            self._alignments.append(alignment)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalised text to the corresponding span of the original."""
        for alignment in reversed(self._alignments):
            start = alignment.source_of(start)[0]
            end = alignment.source_of(end - 1)[1]
        return start, end
