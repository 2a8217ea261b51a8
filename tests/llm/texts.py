"""Synthetic test texts and simple tokenization helpers."""

import hashlib
import random
import re
import string

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "It's they're I'M we've ''s 'll'd  'tis\n\n  end '",
    "a<|endoftext|>b <|endoftext|> <|endoftext|><|endoftext|>'s <|endof",
    "text|> Éa éA\u00a0\u00a0x \u3000y\u0085z \x00\x1c\x7f ١٢٣ ½Ⅳ 日本語 😀👩\u200d💻 e\u0301",
    "a" * 3_001 + " " * 700 + "=" * 999,
    " ".join(f"w{i % 977}" for i in range(30_000)),
]

# The edge-case texts, plus an exact duplicate row, a duplicate ID with different text, and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (3, "another text"),
    (None, "no id"),
]


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(ASCII_LOWER))


def generate_random_words(
    rng: random.Random, num_words: int, vocabulary: int = 5_000
) -> list[str]:
    return [f"word{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_random_words(
            rng, rng.randint(0, 1), vocabulary=30
        )
    return words


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
