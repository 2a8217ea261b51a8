r"""A chat template with a deterministic parser that verifies rendered conversations round-trip.

    conversation = turn*
    turn         = opening label separator content closing "\n"

In a label or content, an escape such as ``\u{23}`` represents the character with that hexadecimal code point. All
other backslashes are literal, so code and formulas are left unchanged.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

ESCAPE_PATTERN = re.compile(r"\\u\{((?:10|[0-9a-f])?[0-9a-f]{1,4})\}")
DEFAULT_ROLE_LABELS = {"system": "System", "user": "User", "assistant": "Assistant"}


class MalformedChatError(ValueError):
    """Raised when text does not conform to the template's grammar."""


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ParsedChat(NamedTuple):
    """Parsed turns and their content spans in the rendered text, as end-exclusive code point offsets."""

    turns: list[Turn]
    spans: list[tuple[int, int]]


@dataclass
class ChatTemplate:
    """Turn delimiters and role labels. A role missing from ``labels`` uses its name as the label."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    labels: Mapping[str, str] = field(default_factory=DEFAULT_ROLE_LABELS.copy)

    def render(self, turns: Sequence[Turn]) -> tuple[str, ParsedChat]:
        """Return text that round-trips to ``turns``, along with its parse result. Only conflicting turns are escaped."""
        text = "".join(self._write(turn, None) for turn in turns)
        if not (parsed := self._read_back(text, turns)):
            text = "".join(map(self._write_reversibly, turns))
            parsed = self._read_back(text, turns)
        if not parsed:
            raise MalformedChatError(
                "the template's control strings run into each other"
            )
        return text, parsed

    def parse(self, text: str) -> ParsedChat:
        """Parse turns in a single left-to-right pass. A misplaced delimiter raises :class:`MalformedChatError`."""
        parsed, position = ParsedChat([], []), 0
        while position < len(text):
            label_start = self._expect(self.opening, text, position)
            label_end = _find_next_stop(self._label_stops, text, label_start)
            start = self._expect(self.separator, text, label_end)
            end = _find_next_stop(self._content_stops, text, start)
            position = self._expect(self.closing + "\n", text, end)
            label = text[label_start:label_end]
            parsed.turns.append(
                Turn(self._roles.get(label, unescape(label)), unescape(text[start:end]))
            )
            parsed.spans.append((start, end))
        return parsed

    def _read_back(
        self, text: str, expected_turns: Sequence[Turn]
    ) -> ParsedChat | None:
        try:
            parsed = self.parse(text)
        except MalformedChatError:
            return None
        return parsed if parsed.turns == list(expected_turns) else None

    def _write_reversibly(self, turn: Turn) -> str:
        """Render a turn using the lowest escaping level that round-trips."""
        for conflicts in self._escalation:
            text = self._write(turn, conflicts)
            if self._read_back(text, [turn]):
                return text
        raise MalformedChatError(
            "the template's control strings clash with its labels or with the escape sequence"
        )

    def _write(
        self, turn: Turn, conflicts: tuple[re.Pattern, re.Pattern] | None
    ) -> str:
        role, content = map(_escape, conflicts, turn) if conflicts else turn
        return f"{self.opening}{self.labels.get(turn.role, role)}{self.separator}{content}{self.closing}\n"

    @staticmethod
    def _expect(delimiter: str, text: str, position: int) -> int:
        if not text.startswith(delimiter, position):
            raise MalformedChatError(f"expected {delimiter!r} at character {position}")
        return position + len(delimiter)

    @cached_property
    def _escalation(self) -> list[tuple[re.Pattern, re.Pattern] | None]:
        """(role, text) patterns per escaping level: none, the first character of reserved sequences, all characters."""
        reserved_label = f"^(?:{_compile_alternation(*self._roles).pattern})$"
        role_pattern = f"(?s)(?={self._label_stops.pattern}|{ESCAPE_PATTERN.pattern}|{reserved_label})."
        text_pattern = (
            f"(?s)(?={self._content_stops.pattern}|{ESCAPE_PATTERN.pattern})."
        )
        return [
            None,
            (re.compile(role_pattern), re.compile(text_pattern)),
            (re.compile("(?s)."),) * 2,
        ]

    @cached_property
    def _label_stops(self) -> re.Pattern:
        return _compile_alternation(self.separator, self.opening, self.closing, "\n")

    @cached_property
    def _content_stops(self) -> re.Pattern:
        return _compile_alternation(self.opening, self.closing)

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {label: role for role, label in self.labels.items()}


def unescape(content: str) -> str:
    """Decode the escape sequences in rendered content."""
    return ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), content)


def _escape(conflicts: re.Pattern, text: str) -> str:
    return conflicts.sub(lambda match: f"\\u{{{ord(match[0]):x}}}", text)


def _compile_alternation(*literals: str) -> re.Pattern:
    return re.compile("|".join(map(re.escape, literals)))


def _find_next_stop(stop_pattern: re.Pattern, text: str, start: int) -> int:
    match = stop_pattern.search(text, start)
    return match.start() if match else len(text)
