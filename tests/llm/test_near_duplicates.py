"""Tests for near-duplicate grouping against all-pairs Jaccard similarity of shingle sets."""

import re
from itertools import combinations

from starmart.llm.crowds import find_cross_group_candidates
from starmart.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from starmart.sinks.scratch import Scratch
from tests.llm.corpora import documents, words
from tests.support import bag, create_dataframe, collect_rows


def compute_expected_groups(texts_by_id):
    shingles = {}
    for doc_id, text in texts_by_id.items():
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        } - {()}
    roots = {doc_id: doc_id for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if (
            overlap
            and roots[a] != roots[b]
            and 4 * overlap >= 3 * (len(left) + len(right) - overlap)
        ):
            low, high = sorted([roots[a], roots[b]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return sorted((n, len(shingles[n]), root, n == root) for n, root in roots.items())


def assert_expected_groups(spark, rng, texts):
    texts_by_id = dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    groups_df = find_near_duplicates(documents(spark, texts_by_id.items()))
    assert sorted(collect_rows(groups_df)) == compute_expected_groups(texts_by_id)


def mutate_text(rng, base_words, num_edits):
    replacements = dict(
        zip(rng.sample(range(len(base_words)), num_edits), words(rng, num_edits, "de"))
    )
    return " ".join(replacements.get(i, word) for i, word in enumerate(base_words))


def test_groups_exact_transitive_and_borderline_duplicates(spark, pick):
    chain_words = words(pick, 400)
    base_words = words(pick, 150)
    long_doc = words(pick, 60_000)
    texts = [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 12)]
    texts += [
        mutate_text(pick, base_words, num_edits)
        for num_edits in [0, *[3, 4, 5, 6] * 40]
    ]
    texts += [
        " ".join(long_doc),
        mutate_text(pick, long_doc, 500),
        " ".join(long_doc[:40_000]),
    ]
    for pair_words in (words(pick, 104) for _ in range(60)):
        texts += [" ".join(pair_words), " ".join(pair_words[: pick.choice([78, 79])])]
    texts += [
        "One two",
        "one\t TWO\n",
        "one two three",
        "É a",
        "é a",
        None,
        None,
        "",
        " ",
        " ",
    ]
    assert_expected_groups(spark, pick, texts + ["a copy of the same few words"] * 150)


def test_finds_duplicates_among_documents_with_shared_boilerplate(
    spark, large_table_plans, pick
):
    boilerplate = words(pick, 200)
    suffixes = [words(pick, 25) for _ in range(150)]
    texts = [boilerplate + pick.choice(suffixes) + words(pick, 35) for _ in range(300)]
    texts += [boilerplate + words(pick, size) for size in range(25, 50)]
    assert_expected_groups(spark, pick, [" ".join(text) for text in texts])


def test_handles_many_variants_just_below_threshold_without_original(spark, pick):
    original = words(pick, 60)
    assert_expected_groups(
        spark, pick, [mutate_text(pick, original, 2) for _ in range(700)]
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A b", "en"),
        (2, "A b", "en"),
        (None, "c"),
        (4, "a b"),
        (4, "z"),
        (5,),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert bag(deduplicated_df.select("doc_id", "text")) == bag(
        [(2, "A b"), (4, "z"), (5, None)]
    )


def test_exact_search_candidates_include_all_cross_group_matches(
    spark, large_table_plans, pick
):
    hash_pool = [pick.getrandbits(63) for _ in range(24)]
    shingles = [set(pick.sample(hash_pool, pick.randrange(12, 22))) for _ in range(120)]
    groups = [0 if n < 50 else n // 3 for n in range(120)]
    input_df = create_dataframe(
        spark,
        "doc_id long, group long, set array<long>",
        zip(range(120), groups, shingles),
    )
    assert set(
        collect_rows(find_cross_group_candidates(input_df, 75, Scratch("crowd")))
    ) >= {
        (b, a)
        for a, b in combinations(range(120), 2)
        if groups[a] != groups[b]
        and 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    }


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
