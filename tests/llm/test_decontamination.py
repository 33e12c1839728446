"""Tests for prefix-filtered decontamination against a brute-force n-gram comparison."""

import re

import pytest

from starmart.llm.decontamination import (
    drop_contaminated,
    find_passages,
    measure_contamination,
)
from tests.llm.corpora import documents, generate_text
from tests.support import (
    bag,
    create_dataframe,
    physical_plan,
    collect_rows,
    written_plans,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize_reference(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_expected_report(text, items):
    words = tokenize_reference(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_reference(item_text)
        size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_contamination_report_matches_brute_force(spark, pick, request, is_large):
    if is_large:
        request.getfixturevalue("large_table_plans")
    items = [
        (n, generate_text(pick, size))
        for n, size in enumerate([1, 2, 4, 5, 12, 13, 14, 40])
    ]
    items += [
        items[7],
        (10, items[7][1]),
        (None, generate_text(pick, 15)),
        (11, None),
        (12, "?!"),
    ]
    items += [(13, "la " * 15), (14, "École ÉTÉ")]

    def generate_excerpt():
        words = (pick.choice(items)[1] or "").split()
        excerpt_words = words[
            pick.choice([0, 0, 1]) : pick.choice([None, None, -1, 20])
        ]
        return pick.choice([" ", ",\n", "_"]).join(
            map(pick.choice([str, str.upper]), excerpt_words)
        )

    texts = [
        f"{generate_excerpt()} {generate_text(pick, pick.choice([0, 9, 300]))} {generate_excerpt()}"
        for _ in range(90)
    ]
    texts += [
        None,
        "",
        "la " * 500,
        "école été",
        f"{generate_text(pick, 60_000)} {items[5][1]}",
    ]
    report_df = measure_contamination(
        documents(spark, enumerate(texts)), create_dataframe(spark, ITEM_SCHEMA, items)
    )
    assert sorted(collect_rows(report_df)) == [
        (n, *compute_expected_report(t, items)) for n, t in enumerate(texts)
    ]


def test_drops_documents_at_five_percent_overlap_without_python_udfs(spark):
    benchmark_df = create_dataframe(spark, ITEM_SCHEMA, [(7, "secret")])
    rows = [
        (1, "a " * 19 + "Secret"),
        *[(2, "a " * 20 + "secret")] * 2,
        (3, None),
        (None, "a"),
    ]
    input_df = documents(spark, rows)
    with written_plans() as plans:
        clean_df = drop_contaminated(input_df, benchmark_df)
    assert not re.search("Python|Arrow|Cartesian", "".join(plans))
    assert clean_df.columns == input_df.columns
    assert bag(clean_df.select("doc_id")) == bag([(2,), (3,)])
    assert bag(find_passages(input_df, benchmark_df)) == bag(
        [(1, 19, 1, 7), (2, 20, 1, 7)]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark_df = create_dataframe(spark, ITEM_SCHEMA, [(1, "a b")])
    empty_benchmark_df = create_dataframe(spark, ITEM_SCHEMA, [])
    assert measure_contamination(documents(spark, []), benchmark_df).isEmpty()
    report_df = measure_contamination(
        documents(spark, [(1, "a b")]), empty_benchmark_df
    )
    assert collect_rows(report_df) == [(1, 2, 0, [], False)]


def test_corpus_matches_are_not_broadcast(spark):
    input_df = documents(spark, [(1, "a b c"), (2, "d")])
    benchmark_df = create_dataframe(spark, ITEM_SCHEMA, [(7, "b c")])
    with written_plans() as plans:
        plans.append(physical_plan(measure_contamination(input_df, benchmark_df)))
        plans.append(physical_plan(find_passages(input_df, benchmark_df)))
    assert not re.search(
        r"BroadcastHashJoin \[(doc_id|passage.*BuildLeft)", "".join(plans)
    )
