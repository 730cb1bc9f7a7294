"""Synthetic text data for tests."""

import random
import re

TEXTS_SCHEMA = "doc_id bigint, text string"
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two words",
    "ÉCOLE İstanbul STRAßE école",
    "no break here\x1cor\x85here",
    "nul\x00byte and \U0001f600 漢字",
    "x" * 70_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate random text in which every third word is a stop word."""
    random_words = (
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(4, 9)))
        for _ in range(num_words)
    )
    return " ".join(
        word if i % 3 else rng.choice(["the", "of", "and"])
        for i, word in enumerate(random_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with nulls in both columns, duplicate rows, a duplicate ID and a very long text."""
    long_text = generate_prose(random.Random(0), 30_000)
    rows = list(enumerate([*EDGE_CASE_TEXTS, long_text], 9000))
    return [
        *rows,
        (None, None),
        (None, "no id here"),
        rows[4],
        rows[-1],
        (9003, "another text under a used id"),
    ]
