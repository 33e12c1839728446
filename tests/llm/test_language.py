"""Tests for language identification, including fallback to weaker signals for ambiguous text."""

import random
from itertools import product
from string import ascii_lowercase

import pytest

from starmart.llm.language import (
    extract_document_evidence,
    identify_languages,
    filter_by_language,
    extract_page_evidence,
)
from starmart.llm.language_profiles import fit_language_profiles
from tests.llm.corpora import WORDS, collect_by_doc_id, documents, generate_text
from tests.support import bag, create_dataframe, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def profiles(spark):
    """Fit profiles for three synthetic languages that share only the word 'taxi'."""
    rng = random.Random(1)
    rows = [
        (0, f"{generate_text(rng, 40, tag)} taxi", tag)
        for tag in WORDS
        for _ in range(60)
    ]
    return fit_language_profiles(extract_document_evidence(documents(spark, rows)))


def test_identifies_held_out_texts_despite_wrong_declared_language(
    spark, profiles, pick
):
    expected = pick.choices(list(WORDS), k=200)
    rows = [
        (n, generate_text(pick, 6, tag), "en", "one source")
        for n, tag in enumerate(expected)
    ]
    evidence_df = extract_document_evidence(documents(spark, rows))
    predictions = collect_by_doc_id(
        identify_languages(evidence_df, profiles, ["doc_id"])
    )
    assert [predictions[n].language for n in range(200)] == expected


def test_page_metadata_resolves_ambiguous_text(
    spark, large_table_plans, profiles, pick
):
    # All URLs are synthetic.
    host_languages = {"a.alpha.test": "de", "a.beta.test": "fr", "a.gamma.test": "en"}
    host_languages |= {"a.alpha.co.zz": "de", "a.beta.co.zz": "fr"}
    unambiguous_rows = [
        (None, f"https://{host}/", generate_text(pick, 20, tag))
        for host, tag in host_languages.items()
    ] * 30
    ambiguous_cases = {
        ("http://user@A.alpha.test:80/x", "taxi"): "de",
        ("https://new.beta.test/", "taxi"): "fr",
        ("https://new.alpha.co.zz/", "taxi"): "de",
        ("https://new.beta.co.zz/", "taxi"): "fr",
        ("https://made-up.example.fr/", "taxi"): "fr",
        ("https://made-up.example.de/", "taxi"): "de",
        (None, "<HTML class=a lang='de-AT'>taxi"): "de",
        (
            None,
            f'<html lang="fr"><script>{generate_text(pick, 50)}</script><p>taxi</p>',
        ): "fr",
    }
    pages_df = create_dataframe(
        spark,
        PAGE_SCHEMA,
        unambiguous_rows + [(n, *page) for n, page in enumerate(ambiguous_cases)],
    )
    predictions = (
        identify_languages(extract_page_evidence(pages_df), profiles, ["page_id"])
        .dropna()
        .collect()
    )
    assert [row.language for row in sorted(predictions)] == list(
        ambiguous_cases.values()
    )


def test_filter_keeps_only_requested_languages(spark, profiles, pick):
    rows = [
        (1, generate_text(pick, 200_000)),
        *[(2, generate_text(pick, 9, "fr"), "??")] * 2,
    ]
    rows += [
        (3, generate_text(pick, 9, "de")),
        (4, None, "en"),
        (5, "", "en"),
        (6, "12 34", "en"),
    ]
    rows += [(7, "совсем другой язык " * 5, "en"), (None, generate_text(pick, 9))]
    input_df = documents(spark, rows)
    filtered_df = filter_by_language(input_df, profiles, ["en", "fr"])
    assert filtered_df.columns == input_df.columns
    assert bag(filtered_df.select("doc_id")) == bag([(1,), (2,)])


def test_rare_language_tags_share_a_profile_without_dropping_documents(spark, pick):
    rare_tags = ["q" + "".join(pair) for pair in product(ascii_lowercase, repeat=2)]
    rows = [(n, generate_text(pick, 30, "fr"), tag) for n, tag in enumerate(rare_tags)]
    rows += [(-n, generate_text(pick, 30), "zu") for n in range(1, 50)]
    evidence_df = extract_document_evidence(documents(spark, rows))
    pooled_profiles = fit_language_profiles(evidence_df, named_languages=1)
    assert pooled_profiles.languages == ("und", "mis", "zu")
    predictions_df = identify_languages(
        evidence_df, pooled_profiles, ["doc_id"]
    ).select("language", "accepted")
    assert bag(predictions_df) == {("mis", True): 676, ("zu", True): 49}


def test_language_is_undetermined_without_training_data(spark):
    empty_evidence_df = extract_document_evidence(documents(spark, []))
    empty_profiles = fit_language_profiles(empty_evidence_df)
    assert identify_languages(empty_evidence_df, empty_profiles, ["doc_id"]).isEmpty()
    page_evidence_df = extract_page_evidence(
        create_dataframe(
            spark, PAGE_SCHEMA, [(None, None, None), (None, "::", "<p>words")]
        )
    )
    predictions_df = identify_languages(page_evidence_df, empty_profiles, ["page_id"])
    assert collect_rows(predictions_df) == [(None, "und", 1.0, "und", False)] * 2
