"""Tests for spelling standardization, using pure-Python Unicode normalization as the reference."""

import unicodedata
from collections import Counter

from starmart.quality import spellings
from starmart.schemas import BILLING_COLUMNS, USERS
from tests.support import bag, query_duckdb, collect_rows, write_input_tables

PADDING = " \t\N{NO-BREAK SPACE}"


def normalize_text(text):
    decomposed = unicodedata.normalize("NFKD", text.strip(PADDING)).casefold()
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def get_canonical_spellings(source_dir, table, column):
    """Return raw spelling counts, a raw-to-canonical mapping and trimmed spelling counts.

    Both counts are over distinct rows.
    """
    _, rows = query_duckdb(
        source_dir, f"select {column} from (select distinct * from {table})"
    )
    texts = [text for (text,) in rows if text is not None]
    trimmed_counts = Counter(text.strip(PADDING) for text in texts)
    canonical = {}
    for text in sorted(trimmed_counts, key=lambda text: (-trimmed_counts[text], text)):
        canonical.setdefault(normalize_text(text), text)
    return (
        Counter(texts),
        {text: canonical[normalize_text(text)] for text in texts},
        trimmed_counts,
    )


def test_every_variant_is_listed_with_its_canonical_spelling(spark, any_dir):
    expected = []
    for spec, columns in spellings.GROUPING_COLUMNS.items():
        for column in columns:
            raw_counts, canonical, trimmed_counts = get_canonical_spellings(
                any_dir, spec.name, column
            )
            expected += [
                (
                    spec.name,
                    column,
                    text,
                    raw_counts[text],
                    canonical[text],
                    trimmed_counts[canonical[text]],
                )
                for text in raw_counts
                if text != canonical[text]
            ]
    assert bag(spellings.run_spelling_variants(spark, any_dir)) == bag(expected)


def test_standardization_changes_only_billing_location_spellings(spark, any_dir):
    canonical_maps = [
        get_canonical_spellings(any_dir, USERS.name, column)[1]
        for column in BILLING_COLUMNS
    ]
    _, users = query_duckdb(any_dir, "select distinct * from shop_users")
    expected = [(*user[:4], *map(dict.get, canonical_maps, user[4:])) for user in users]
    assert bag(spellings.run_standardize_user_places(spark, any_dir)) == bag(expected)


def test_case_accent_and_whitespace_variants_map_to_most_frequent_spelling(
    spark, tmp_path
):
    cities = ["Évora", "Évora", "EVORA", " évora ", "Evoria", None]
    source_dir = write_input_tables(
        tmp_path, {USERS: [(i, *[None] * 3, city) for i, city in enumerate(cities)]}
    )
    users = sorted(
        collect_rows(spellings.run_standardize_user_places(spark, source_dir))
    )
    assert [user[4] for user in users] == ["Évora"] * 4 + ["Evoria", None]


def test_duplicate_users_count_once_and_whitespace_is_trimmed(spark, tmp_path):
    cities = [
        *[(1, "PARIS ")] * 3,
        (2, "Paris"),
        (3, "Paris"),
        (4, "\tLyon\N{NO-BREAK SPACE}"),
    ]
    source_dir = write_input_tables(
        tmp_path, {USERS: [(user_id, *[None] * 3, city) for user_id, city in cities]}
    )
    users = sorted(
        collect_rows(spellings.run_standardize_user_places(spark, source_dir))
    )
    assert [user[4] for user in users] == ["Paris"] * 3 + ["Lyon"]
