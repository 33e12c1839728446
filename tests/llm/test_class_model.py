"""Tests for the class model: exact counts, normalized probabilities and word clustering."""

import math
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.class_model import SUFFIX_BUCKETS, fit_class_model, score_texts
from tests.llm.corpora import WORDS, collect_by_doc_id, documents, generate_text
from tests.support import collect_rows, written_plans


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def get_word_classes(model, words):
    class_by_word = dict(collect_rows(model.words.dropna().select("word", "class")))
    in_memory_classes = model.class_of_item[model.lexicon.look_up(pa.array(words))[0]]
    return np.array(
        [
            class_by_word.get(word, fallback)
            for word, fallback in zip(words, in_memory_classes)
        ]
    )


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for local_dir in disk_manager.localDirsString()
        for file in Path(local_dir).glob("*/shuffle*.data")
    }


def test_counts_are_exact_and_probabilities_sum_to_one(spark, large_table_plans, pick):
    train_texts = [generate_text(pick, 30) for _ in range(30)] + [
        None,
        "",
        "É é\xa0x A a",
        "y" * 900,
    ] * 2
    texts = [*train_texts, "unseen WORDS " * 9, generate_text(pick, 300_000)]
    options = {"classes": 5, "min_count": 2, "words_in_memory": 50, "sweeps": 1}
    model = fit_class_model(
        documents(spark, [(None, text) for text in train_texts]), **options
    )
    scored = collect_by_doc_id(score_texts(documents(spark, enumerate(texts)), model))
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert (model.tokens, model.types) == (counts.total(), len(counts))
    for doc_id, text in enumerate(texts):
        token_counts = np.array([counts[token] for token in tokens(text)])
        row = scored[doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        unigram_probs = (token_counts + 1) / (counts.total() + len(counts) + 1)
        assert row.unigram_score == pytest.approx(np.log10(unigram_probs).sum())
        token_classes = get_word_classes(
            model, [(token or b"\n").decode() for token in tokens(text)]
        )
        log_emissions = (
            np.log10(token_counts + 1) - model.log_class_sizes[token_classes]
        )
        log_transitions = model.log_transitions[
            np.roll(token_classes, 1), token_classes
        ]
        assert row.score == pytest.approx((log_transitions + log_emissions).sum())

    words, word_counts = zip(*collect_rows(model.vocabulary))
    outcome_classes = np.concatenate(
        [get_word_classes(model, words), model.class_of_item[-SUFFIX_BUCKETS:]]
    )
    emissions = (
        np.array([*word_counts, *[0] * SUFFIX_BUCKETS]) + 1
    ) / 10 ** model.log_class_sizes[outcome_classes]
    assert 10 ** model.log_transitions[:, outcome_classes] @ emissions == pytest.approx(
        1
    )


def test_exchange_clustering_recovers_grammar_word_classes(spark, pick):
    word_groups = [vocabulary[:12] for vocabulary in WORDS.values()]
    texts = [[pick.choice(group) for group in word_groups * 4] for _ in range(4_000)]
    train_df = documents(spark, enumerate(map(" ".join, texts[1:])))
    model = fit_class_model(train_df, classes=4)
    assert sorted(
        class_id
        for group in word_groups
        for class_id in set(get_word_classes(model, group))
    ) == [1, 2, 3]

    holdout_df = documents(
        spark, [(1, " ".join(texts[0])), (2, " ".join(texts[0][::-1]))]
    )
    scored = collect_by_doc_id(score_texts(holdout_df, model))
    assert scored[2].score < scored[1].unigram_score < scored[1].score
    assert scored[1].perplexity < 13


def test_many_words_with_same_suffix_are_clustered_by_context(spark, pick):
    word_groups = {
        prefix: [f"{prefix}{i}ing" for i in range(5_000)] for prefix in ("a", "b")
    }
    phrases = [
        f"{prefix} {word} {prefix}."
        for prefix, group in word_groups.items()
        for word in group
    ] * 6
    pick.shuffle(phrases)
    texts = [
        " ".join(phrases[start : start + 20]) for start in range(0, len(phrases), 20)
    ]
    model = fit_class_model(documents(spark, enumerate(texts)), words_in_memory=100)
    a_classes, b_classes = (
        set(get_word_classes(model, group)) for group in word_groups.values()
    )
    assert not a_classes & b_classes

    holdout_df = documents(spark, enumerate(["b b999ing b.", "b a999ing b."]))
    scored = collect_by_doc_id(score_texts(holdout_df, model))
    assert scored[0].score > scored[1].score + 1


def test_words_not_held_in_memory_are_not_shuffled_per_occurrence(
    spark, large_table_plans
):
    model = fit_class_model(
        documents(spark, [(1, "a b " * 9)]), words_in_memory=0, sweeps=0
    )
    existing_files = list_shuffle_files(spark)
    scored = score_texts(documents(spark, enumerate(["a b c " * 1_000] * 100)), model)
    assert {(row.n_tokens, row.n_known) for row in scored.collect()} == {(3_001, 2_001)}
    assert (
        sum(file.stat().st_size for file in list_shuffle_files(spark) - existing_files)
        < 100_000
    )


def test_fit_does_not_accumulate_shuffle_files(spark, pick):
    train_df = documents(spark, enumerate(generate_text(pick, 30) for _ in range(30)))
    existing_files = list_shuffle_files(spark)

    def count_shuffles_on_disk(_):
        # Spark removes shuffle files asynchronously.
        time.sleep(0.2)
        return len(
            {
                file.name.split("_")[1]
                for file in list_shuffle_files(spark) - existing_files
            }
        )

    with written_plans(count_shuffles_on_disk) as shuffle_counts:
        fit_class_model(train_df, sweeps=1)
    assert max(shuffle_counts) <= 2


def test_words_in_memory_limit_does_not_affect_scores(spark, pick):
    train_df = documents(
        spark,
        enumerate([*(generate_text(pick, 200) for _ in range(30)), None, "é\x00 x"]),
    )
    holdout_df = documents(spark, [(99, "never seen " + generate_text(pick, 50))])
    low_limit_scores, high_limit_scores = (
        collect_by_doc_id(
            score_texts(
                train_df.union(holdout_df),
                fit_class_model(train_df, 300, 2, limit, sweeps=1),
            )
        )
        for limit in (3, 10_000)
    )
    assert low_limit_scores.keys() == high_limit_scores.keys()
    for doc_id, row in low_limit_scores.items():
        assert tuple(row) == pytest.approx(tuple(high_limit_scores[doc_id]), rel=1e-12)


def test_model_fit_on_empty_corpus_scores_every_row(spark):
    empty_df = documents(spark, [])
    model = fit_class_model(empty_df, sweeps=1)
    assert score_texts(empty_df, model).isEmpty()
    scored = collect_rows(score_texts(documents(spark, [(None, "a b")] * 2), model))
    assert [row[:4] for row in scored] == [(None, 3, 0, 0.0)] * 2
    assert all(math.isfinite(row[4]) for row in scored)
