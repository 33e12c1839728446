"""Toxicity scoring with a factorization machine over hashed terms.

See Rendle, "Factorization Machines" (2010). Each term has a weight and a latent vector, and each
pair of terms in a text contributes the dot product of their vectors. This lets the model learn
that an insult and a group mention are toxic together even if each is harmless alone.

Features are binary indicators for words and their stems. They are not normalized by text length,
so an insult has the same effect in long and short texts. Terms are hashed into a fixed number of
buckets, and every bucket that occurs in the labelled sample is trained.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.arrays import (
    hash_spans,
    normalize_word_bytes,
    to_list_array,
    mix64,
    counts_to_offsets,
)
from starmart.llm.tasks import map_texts
from starmart.llm.training import (
    Adam,
    sample_balanced_batches,
    labelled_sample,
    sigmoid,
)

MAX_PER_CLASS = 10_000
NUM_BUCKETS = 2**20
NUM_FACTORS = 8

_STEM_BYTES = 5
# Critical value of the G-test (likelihood-ratio test) at p = 0.001.
_G_TEST_THRESHOLD = 10.83
_STEPS, _BATCH = 1000, 256
_WEIGHT_RATE, _FACTOR_RATE = 0.3, 0.05
_TELLING_PENALTY = 0.015
_COMMON_PENALTY = 0.15
_FACTOR_PENALTY = 0.05


@dataclass(frozen=True)
class SparseRows:
    """A sparse binary matrix, stored as nonzero column indices and a nonzero count per row."""

    columns: np.ndarray
    counts: np.ndarray
    width: int

    # Make NumPy defer ``array @ rows`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __matmul__(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self.counts), *values.shape[1:]), values.dtype)
        nonempty_rows = np.flatnonzero(self.counts)
        gathered = values.take(self.columns, axis=0)
        sums[nonempty_rows] = np.add.reduceat(
            gathered, counts_to_offsets(self.counts)[nonempty_rows]
        )
        return sums

    def __rmatmul__(self, values: np.ndarray) -> np.ndarray:
        if values.ndim > 1:
            return np.array([row @ self for row in values]).reshape(
                len(values), self.width
            )
        sums = np.bincount(
            self.columns, values.astype(float).repeat(self.counts), self.width
        )
        return sums.astype(values.dtype)


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a linear weight and a latent vector for each bucket seen in training."""

    buckets: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, features: SparseRows | np.ndarray) -> np.ndarray:
        """Return the log-odds of each binary feature row, with pairwise terms in linear time."""
        return self._logits(features, features @ self.factors)

    def gradients(
        self, features: SparseRows | np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to bias, weights and factors."""
        sums = features @ self.factors
        errors = (
            (sigmoid(self._logits(features, sums)) - labels) / len(labels)
        ).astype(sums.dtype)
        weight_grad = errors @ features
        sum_grad = ((errors * sums.T) @ features).T
        return [
            errors.sum(keepdims=True),
            weight_grad,
            sum_grad - weight_grad[:, None] * self.factors,
        ]

    def narrowed(
        self, features: SparseRows
    ) -> tuple["FactorizationMachine", SparseRows]:
        """Return the model and features with unused columns pruned. Logits are unchanged."""
        is_active = np.zeros(features.width, bool)
        index_map = np.empty(features.width, np.intp)
        is_active[features.columns] = True
        active = np.flatnonzero(is_active)
        index_map[active] = np.arange(len(active))
        params = (
            self.buckets[active],
            self.bias,
            self.weights[active],
            self.factors.take(active, axis=0),
        )
        active_features = SparseRows(
            index_map.take(features.columns), features.counts, len(active)
        )
        return FactorizationMachine(*params), active_features

    def _logits(
        self, features: SparseRows | np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        sq_norms = np.einsum("ij,ij->i", self.factors, self.factors)
        return (
            self.bias
            + features @ (self.weights - sq_norms / 2)
            + (sums**2).sum(axis=1) / 2
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_per_class: int = MAX_PER_CLASS,
    factors: int = NUM_FACTORS,
) -> FactorizationMachine:
    """Train on at most ``max_per_class`` labelled texts per class, weighting classes equally.

    Texts are deduplicated. Terms are hashed on the executors, and each text's buckets are then
    collected to the driver. If either class has no examples, every score is 0.5. See
    ``labelled_sample`` for how invalid and conflicting labels are handled.
    """
    with labelled_sample(
        documents, labels, label, max_per_class, fold_copies=True
    ) as sample:
        hashed = map_texts(
            sample,
            lambda texts: [to_list_array(*_get_term_buckets(texts))],
            "buckets array<int>",
        )
        examples = hashed.toArrow().sort_by("draw")
    return _train(examples["buckets"].to_numpy(), examples["label"].to_numpy(), factors)


def score_toxicity(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each full text, without a shuffle.

    Each input row produces one output row, including duplicates and rows with a null id. Null or
    empty text scores the same as text with no known terms. Other columns are ignored.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.StringArray) -> list:
        submodel, features = broadcast_model.value.narrowed(
            _build_presence_matrix(texts, broadcast_model.value.buckets)
        )
        return [sigmoid(submodel.logits(features).astype(np.float64))]

    return map_texts(documents.select("doc_id", "text"), score_texts, "score double")


def _hash_terms(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and the (word hash, stem hash) pair for each word."""
    normalized, offsets = normalize_word_bytes(texts, digits=True)
    starts, ends = (np.flatnonzero(np.diff(normalized > 0)) + 1).reshape(-1, 2).T
    word_hashes = hash_spans(normalized, starts, ends - starts)
    stem_hashes = mix64(
        hash_spans(normalized, starts, np.minimum(ends - starts, _STEM_BYTES))
    )
    return np.searchsorted(offsets, starts) - 1, np.column_stack(
        [word_hashes, stem_hashes]
    )


def _get_term_buckets(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct term buckets, flattened, and the bucket count per text."""
    text_indices, hashes = _hash_terms(texts)
    keys = np.sort(
        text_indices[:, None] * NUM_BUCKETS + (hashes % NUM_BUCKETS).astype(np.int64),
        axis=None,
    )
    text_indices, buckets = np.divmod(keys[np.diff(keys, prepend=-1) > 0], NUM_BUCKETS)
    return buckets.astype(np.int32), np.bincount(text_indices, minlength=len(texts))


def _map_buckets_to_columns(buckets: np.ndarray) -> np.ndarray:
    """Map every hash bucket to its index in ``buckets``, or -1 if absent."""
    columns = np.full(NUM_BUCKETS, -1, np.int32)
    columns[buckets] = np.arange(len(buckets))
    return columns


def _build_presence_matrix(texts: pa.StringArray, buckets: np.ndarray) -> SparseRows:
    """Build a binary document-term matrix with one column for each of the given buckets."""
    term_buckets, counts = _get_term_buckets(texts)
    columns = _map_buckets_to_columns(buckets)[term_buckets]
    is_known = columns >= 0
    known_counts = np.diff(counts_to_offsets(is_known)[counts_to_offsets(counts)])
    return SparseRows(columns[is_known], known_counts, len(buckets))


def _compute_g_statistic(doc_counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Compute the G statistic of each bucket's presence-by-label contingency table."""

    def log_likelihood(counts: np.ndarray, total: int) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / total) for n in (counts, total - counts)
        )

    return 2 * (
        sum(map(log_likelihood, doc_counts, class_sizes))
        - log_likelihood(doc_counts.sum(axis=0), class_sizes.sum())
    )


def _train(
    examples: np.ndarray, labels: np.ndarray, factors: int
) -> FactorizationMachine:
    """Minimize the log loss with an L1 penalty on weights and an L2 penalty on factors.

    Both shrink the parameters of uninformative terms to zero so they do not accumulate in long
    texts. The penalties scale with gradient noise, which increases with term frequency and
    decreases with sample size. Rare terms could overfit individual examples, so unless a term is
    significant under the G-test, its L1 penalty includes the largest gradient a single example
    can contribute, and its L2 penalty increases with its rarity.

    Each example is an array of buckets. A step updates only the factors of buckets in its batch,
    so their penalty is divided by their probability of appearing in a batch.
    """
    class_sizes = np.bincount(labels, minlength=2)
    doc_counts = np.zeros((2, NUM_BUCKETS), np.int32)
    for example, label in zip(examples, labels):
        doc_counts[label, example] += 1
    buckets = np.flatnonzero(doc_counts.any(axis=0))
    initial_factors = (
        np.random.default_rng(0).standard_normal((len(buckets), factors), np.float32)
        / 100
    )
    bias = np.zeros(1, np.float32)
    weights = np.zeros(len(buckets), np.float32)
    if not class_sizes.min():
        return FactorizationMachine(buckets, bias, weights, 0 * initial_factors)
    model = FactorizationMachine(buckets, bias, weights, initial_factors)
    columns = _map_buckets_to_columns(buckets)
    frequency_by_class = doc_counts[:, buckets] / class_sizes[:, None]
    frequency = frequency_by_class.mean(axis=0)
    noise = np.sqrt(frequency / class_sizes.min())
    is_significant = (
        _compute_g_statistic(doc_counts[:, buckets], class_sizes) >= _G_TEST_THRESHOLD
    )
    max_example_grad = 0.5 / class_sizes.min()
    l1_penalty = np.where(
        is_significant,
        _TELLING_PENALTY * noise,
        _COMMON_PENALTY * noise + max_example_grad,
    )
    l2_penalty = (
        _FACTOR_PENALTY
        * np.linalg.norm(noise)
        / np.where(is_significant, 1, np.sqrt(frequency))
    )
    inclusion_prob = 1 - (1 - frequency_by_class).prod(axis=0) ** (_BATCH // 2)
    l1_penalty = l1_penalty.astype(np.float32)
    l2_penalty = (l2_penalty / inclusion_prob).astype(np.float32)
    linear_optimizer = Adam([bias, weights], _WEIGHT_RATE, _STEPS)
    sq_grad_sums = np.zeros(len(buckets), np.float32)
    for step, rows in enumerate(sample_balanced_batches(labels, _STEPS, _BATCH)):
        counts = np.array([len(example) for example in examples[rows]])
        batch = SparseRows(
            columns.take(np.concatenate(examples[rows])), counts, len(buckets)
        )
        submodel, features = model.narrowed(batch)
        bias_grad, active_weight_grad, factor_grad = submodel.gradients(
            features, labels[rows]
        )
        active = columns[submodel.buckets].astype(np.intp)

        sq_grad_sums[active] += np.einsum("ij,ij->i", factor_grad, factor_grad)
        grad_rms = np.sqrt(sq_grad_sums[active] / ((step + 1) * max(factors, 1)))
        step_sizes = _FACTOR_RATE * (1 - step / _STEPS) / (grad_rms + 1e-6)
        updated_factors = submodel.factors - step_sizes[:, None] * factor_grad
        model.factors[active] = (
            updated_factors / (1 + step_sizes * l2_penalty[active])[:, None]
        )

        weight_grad = np.zeros_like(weights)
        weight_grad[active] = active_weight_grad
        thresholds = l1_penalty * linear_optimizer.step([bias_grad, weight_grad])[1]
        weights -= np.minimum(np.maximum(weights, -thresholds), thresholds)
    return model
