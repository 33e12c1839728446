"""Helpers for building small synthetic corpora."""

import random
from itertools import product

from tests.support import create_dataframe

SYLLABLES = {
    "en": ["th", "er", "ing", "ly", "wh", "ea", "nd", "ow", "sh"],
    "de": ["sch", "ung", "keit", "ü", "ß", "pf", "ei", "tz", "ach"],
    "fr": ["eau", "é", "oi", "que", "ç", "ment", "eux", "è", "vi"],
}
WORDS = {
    language: ["".join(parts) for parts in product(syllables, repeat=3)]
    for language, syllables in SYLLABLES.items()
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "size",
    "words",
    "score",
    "start",
    "bucket",
    "spans",
    "host",
    "label",
)


def words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    return rng.choices(WORDS[language], k=count)


def generate_text(rng: random.Random, count: int, language: str = "en") -> str:
    return " ".join(words(rng, count, language))


def documents(spark, rows):
    """Create a corpus DataFrame with extra columns that expose name collisions.

    Each row holds ``doc_id``, ``text`` and optionally ``lang`` and ``source``.
    """
    extra_columns = ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
    return create_dataframe(
        spark,
        f"doc_id long, text string, lang string, source string, {extra_columns}",
        rows,
    )


def collect_by_doc_id(df) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that it is unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
