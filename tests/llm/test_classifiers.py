"""Tests for the toxicity and quality classifiers, evaluated on held-out texts."""

import numpy as np
import pytest

from starmart.llm import quality, toxicity
from starmart.llm.training import labelled_sample, sigmoid
from tests.llm.corpora import collect_by_doc_id, documents, generate_text, words
from tests.support import bag, create_dataframe, collect_rows

# Synthetic placeholders for insults and group names.
INSULTS = ["grumbo", "snorfy", "blarny"]
GROUPS = ["zetans", "quorns", "mivars"]

CLASSIFIERS = [
    (toxicity.fit_toxicity_model, toxicity.score_toxicity),
    (quality.fit_quality_model, quality.score_quality),
]


def score_holdout(spark, fit, score, examples, train_size):
    """Train on the first ``train_size`` examples and return scored rows for the rest."""
    docs = documents(spark, enumerate(text for text, _ in examples))
    labels = create_dataframe(
        spark, "doc_id long, y int", enumerate(y for _, y in examples[:train_size])
    )
    scored = collect_by_doc_id(score(docs, fit(docs, labels, "y")))
    return [scored[doc_id] for doc_id in range(train_size, len(examples))]


def compute_numerical_gradients(weights, predict, labels):
    def compute_loss():
        return -np.mean(np.log(np.where(labels == 1, predict(), 1 - predict())))

    gradients = np.zeros_like(weights)
    for index in np.ndindex(weights.shape):
        base_loss = compute_loss()
        weights[index] += 1e-7
        gradients[index] = (compute_loss() - base_loss) / 1e-7
    return gradients


def test_toxicity_model_learns_pairwise_term_interactions(spark, pick):
    def generate_example():
        insult = pick.randrange(3)
        group = pick.choice([insult, insult, (insult + 1) % 3, (insult + 2) % 3])
        return f"{INSULTS[insult]}, {generate_text(pick, 12)} {GROUPS[group]}!", int(
            insult == group
        )

    examples = [generate_example() for _ in range(900)]
    rows = score_holdout(spark, *CLASSIFIERS[0], examples, 600)
    assert (
        np.mean([(row.score >= 0.7) == y for row, (_, y) in zip(rows, examples[600:])])
        > 0.95
    )


def test_detects_insult_at_end_of_long_text(spark, pick):
    examples = [
        (f"{generate_text(pick, pick.randrange(200))} {pick.choice(INSULTS) * y}", y)
        for y in [0, 0, 1] * 150
    ]
    long_text = generate_text(pick, 200_000)
    examples += [(long_text, 0), (f"{long_text} “GRUMBO”", 1)]
    clean, toxic = score_holdout(spark, *CLASSIFIERS[0], examples, 450)
    assert clean.score < 0.3 < 0.7 < toxic.score


def test_detects_insults_despite_duplicates_of_long_toxic_text(spark, pick):
    examples = [
        (f"{generate_text(pick, 30)} {pick.choice(INSULTS) * y}", y)
        for y in [0, 0, 1] * 150
    ]
    neutral_text = " ".join(f"{i}th" for i in range(3_000))
    duplicates = [(f"{neutral_text} {INSULTS[0]}", 1)] * 500
    rows = score_holdout(spark, *CLASSIFIERS[0], duplicates + examples, 800)
    assert [row.score >= 0.7 for row in rows] == [y for _, y in examples[300:]]


def test_learns_weights_for_thousands_of_predictive_terms(spark):
    # Synthetic insults in 100 sets of 40.
    insults = [" ".join(f"{set_id}x{i}" for i in range(40)) for set_id in range(100)]
    examples = [(f"{insults[n // 2 % 100] * (n % 2)} {n}", n % 2) for n in range(2_200)]
    rows = score_holdout(spark, *CLASSIFIERS[0], examples, 2_000)
    assert [row.score >= 0.7 for row in rows] == [y for _, y in examples[2_000:]]


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradients():
    rng = np.random.default_rng(2)
    params = [rng.normal(0, 0.5, shape) for shape in (1, 6, (6, 3))]
    model = toxicity.FactorizationMachine(np.arange(6), *params)
    features = rng.integers(0, 2, (8, 6)).astype(float)
    labels = np.arange(8) % 2
    interactions = np.einsum(
        "ni,ij,nj->n", features, np.triu(model.factors @ model.factors.T, 1), features
    )
    assert model.logits(features) == pytest.approx(
        model.bias + features @ model.weights + interactions
    )
    for param, gradients in zip(params, model.gradients(features, labels)):
        expected = compute_numerical_gradients(
            param, lambda: sigmoid(model.logits(features)), labels
        )
        assert gradients == pytest.approx(expected, abs=1e-4)


def test_attention_locates_corrupted_passage_from_document_labels(spark, pick):
    corrupt_indices, examples = [], []
    for is_good in [0, 1] * 200:
        passages = [
            words(pick, quality.PASSAGE_WORDS) for _ in range(pick.randrange(3, 9))
        ]
        corrupt_indices.append(pick.randrange(len(passages)))
        if not is_good:
            # Deliberately corrupt one passage with synthetic spam markers.
            passages[corrupt_indices[-1]] = [
                f"{word}$$$" for word in passages[corrupt_indices[-1]]
            ]
        examples.append((" ".join(sum(passages, [])), is_good))
    rows = score_holdout(spark, *CLASSIFIERS[1], examples, 300)
    assert [row.score >= 0.3 for row in rows] == [y for _, y in examples[300:]]
    assert [np.argmax(row.attention) for row in rows[::2]] == corrupt_indices[300::2]
    assert [sum(row.attention) for row in rows] == pytest.approx([1] * 100)


def test_attention_model_matches_numerical_gradients():
    rng = np.random.default_rng(3)
    shapes = [(5, 4), 4, (4, 3), (4, 3), 3, 4, 1]
    model = quality.AttentionModel(*[rng.normal(0, 0.7, shape) for shape in shapes])
    passages = rng.normal(size=(9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])
    for param, gradients in zip(model, model.gradients(passages, sizes, labels)):
        expected = compute_numerical_gradients(
            param, lambda: model.predict(passages, sizes)[0], labels
        )
        assert gradients == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_scores_edge_case_rows_and_ignores_invalid_labels(spark, pick, fit, score):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, None),
        (3, ""),
        (None, "?"),
        (4, generate_text(pick, 300_000)),
    ]
    docs = documents(spark, rows)
    label_rows = [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (9, 0)]
    labels = create_dataframe(spark, "doc_id long, y int", label_rows)
    scored = collect_rows(score(docs, fit(docs, labels, "y")).select("doc_id", "score"))
    assert [doc_id for doc_id, _ in scored] == [doc_id for doc_id, _ in rows]
    assert all(0 <= value <= 1 for _, value in scored)
    assert dict(scored)[2] == dict(scored)[3]


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_model_fit_on_empty_corpus_returns_neutral_score(spark, fit, score):
    empty_df = documents(spark, [])
    model = fit(empty_df, create_dataframe(spark, "doc_id long, y int", []), "y")
    assert score(empty_df, model).isEmpty()
    assert score(documents(spark, [(1, "some text")]), model).first().score == 0.5


def test_sample_size_is_capped_per_class(spark):
    docs = documents(spark, [(n, "text") for n in range(50)])
    labels = create_dataframe(
        spark, "doc_id long, y int", [(n, int(n < 3)) for n in range(500)]
    )
    with labelled_sample(docs, labels, "y", max_per_class=10) as sample:
        assert bag(sample.select("label")) == {(0,): 10, (1,): 3}


def test_sample_deduplicates_texts_using_majority_label(spark):
    docs = documents(spark, [(n, f"text {max(n - 49, 0)}") for n in range(53)])
    labels = create_dataframe(
        spark, "doc_id long, y int", [(n, int(n > 0)) for n in range(53)]
    )
    with labelled_sample(
        docs, labels, "y", max_per_class=4, fold_copies=True
    ) as sample:
        assert bag(sample.select("text", "label")) == bag(
            [(f"text {n}", 1) for n in range(4)]
        )
