"""Score text quality with attention-based multiple-instance learning.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). A text
is a bag of passages, and only the bag has a label. A small network encodes every passage, gated
attention assigns each one a weight, and the weighted mean of the encodings is scored. The
attention weights show which passages contributed most to the score.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import arrays
from starmart.llm.tasks import map_texts
from starmart.llm.training import (
    Adam,
    sample_balanced_batches,
    labelled_sample,
    sigmoid,
)

PASSAGE_WORDS = 64
MAX_PER_CLASS = 4000
MAX_PASSAGES = 100_000

_BYTE_CLASSES = (
    "aeiouy",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "'\"()-",
    "|/\\<>[]{}",
    string.punctuation,
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        np.argmax([*(chr(byte) in members for members in _BYTE_CLASSES), True])
        for byte in range(256)
    ]
)
_LENGTH_BIN_EDGES = (3, 4, 6, 9, 13, 21)
_WORD_BUCKETS = 64
_NUM_FEATURES = _NUM_BYTE_CLASSES + len(_LENGTH_BIN_EDGES) + 1 + _WORD_BUCKETS + 4
_HIDDEN, _GATES = 24, 8
_STEPS = 1200
_BATCH = 64
_RATE = 0.02
_DECAY = 2e-4


class AttentionModel(NamedTuple):
    """Parameters of the passage encoder, the gated attention and the output layer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(
        self, passages: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a score per bag of consecutive passages and an attention weight per passage."""
        *_, weights, _, scores = self._forward(passages, bag_sizes)
        return scores, weights

    def gradients(
        self, passages: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> "AttentionModel":
        """Compute the gradient of the mean log loss with respect to each parameter."""
        encoded, content, gate, weights, pooled, scores = self._forward(
            passages, bag_sizes
        )
        bag_indices = arrays.counts_to_parent_indices(bag_sizes)
        grad_logits = (scores - labels) / len(labels)
        grad_via_pooling = (weights * grad_logits[bag_indices])[:, None] * self.output
        grad_attn_logits = ((encoded - pooled[bag_indices]) * grad_via_pooling).sum(
            axis=1
        )
        grad_gated = grad_attn_logits[:, None] * self.attention
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = (
            grad_via_pooling + grad_content @ self.content.T + grad_gate @ self.gate.T
        )
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return AttentionModel(
            encoder=passages.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            attention=grad_attn_logits @ (content * gate),
            output=grad_logits @ pooled,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _forward(
        self, passages: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        bag_indices = arrays.counts_to_parent_indices(bag_sizes)
        starts = arrays.counts_to_offsets(bag_sizes)[:-1]
        encoded = np.tanh(passages @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        attn_logits = (content * gate) @ self.attention
        weights = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts)[bag_indices]
        )
        weights /= np.add.reduceat(weights, starts)[bag_indices]
        pooled = np.add.reduceat(weights[:, None] * encoded, starts)
        scores = sigmoid(pooled @ self.output + self.output_bias)
        return encoded, content, gate, weights, pooled, scores


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_per_class: int = MAX_PER_CLASS,
    max_passages: int = MAX_PASSAGES,
) -> AttentionModel:
    """Fit the model on a bounded sample of labelled texts, weighting both classes equally.

    The sample has at most ``max_per_class`` untruncated texts per class and ``max_passages``
    passages in total. Spark extracts the passage features, so no text is collected to the driver.
    If either class has no examples, every score is 0.5. See ``labelled_sample`` for label edge
    cases.
    """
    with labelled_sample(documents, labels, label, max_per_class) as sample:
        sizes_df = map_texts(
            sample, lambda texts: [_compute_bag_sizes(texts)], "size long"
        )
        selected_draws = _select_within_budget(
            sizes_df.toArrow().sort_by("draw"), max_passages // 2
        )
        train_df = sample.join(
            F.broadcast(sample.sparkSession.createDataFrame(selected_draws)), "draw"
        )
        bags = (
            map_texts(train_df, _extract_flat_features, "passages array<float>")
            .toArrow()
            .sort_by("draw")
        )
    passages = pc.list_flatten(bags["passages"]).to_numpy().reshape(-1, _NUM_FEATURES)
    bag_sizes = pc.list_value_length(bags["passages"]).to_numpy() // _NUM_FEATURES
    return _train(passages, bag_sizes, bags["label"].to_numpy())


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0-1) and per-passage ``attention`` for each full text.

    There is no shuffle. Each input row produces one output row, including duplicates and rows with
    a null id. A null or empty text is treated as one empty passage. Other columns are ignored.
    """

    def score_batch(texts: pa.StringArray) -> tuple:
        passages, bag_sizes = extract_passage_features(texts)
        scores, weights = model.predict(passages, bag_sizes)
        return scores, arrays.to_list_array(weights, bag_sizes)

    texts = documents.select("doc_id", "text")
    return map_texts(texts, score_batch, "score double, attention array<double>")


def extract_passage_features(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage and the number of passages in each text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words. The features are
    square roots of the relative frequencies of character classes, word lengths, hashed words, and
    words that repeat the previous word, a word in the passage, or an earlier trigram in the text.
    """
    words, word_counts = arrays.split_words(texts)
    bag_sizes = _count_passages(word_counts)
    text_indices = arrays.counts_to_parent_indices(word_counts)
    bag_offsets = arrays.counts_to_offsets(bag_sizes)
    passage_indices = (
        bag_offsets[text_indices]
        + arrays.counts_to_local_indices(word_counts)
        * bag_sizes[text_indices]
        // word_counts[text_indices]
    )
    data, offsets = arrays.get_utf8_buffers(words)
    lengths = np.diff(offsets)
    hashes = arrays.hash_strings(words)

    def compute_frequencies(
        rows: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            rows * num_bins + bins, minlength=bag_offsets[-1] * num_bins
        ).reshape(-1, num_bins)
        return histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)

    prev_hashes = _lag_within_groups(hashes, word_counts)
    trigram_hashes = (
        arrays.mix64(
            arrays.mix64(_lag_within_groups(prev_hashes, word_counts)) + prev_hashes
        )
        + hashes
    )
    repeat_flags = (
        hashes == prev_hashes,
        _flag_repeats(hashes, passage_indices),
        _flag_repeats(trigram_hashes, text_indices),
    )
    features = [
        compute_frequencies(
            np.repeat(passage_indices, lengths), _BYTE_TO_CLASS[data], _NUM_BYTE_CLASSES
        ),
        compute_frequencies(
            passage_indices,
            np.digitize(lengths, _LENGTH_BIN_EDGES),
            len(_LENGTH_BIN_EDGES) + 1,
        ),
        compute_frequencies(
            passage_indices, (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
        *[
            compute_frequencies(passage_indices, is_repeat, 2)[:, 1]
            for is_repeat in repeat_flags
        ],
        np.bincount(passage_indices, minlength=bag_offsets[-1]) / PASSAGE_WORDS,
    ]
    return np.sqrt(np.column_stack(features)), bag_sizes


def _count_passages(word_counts: np.ndarray) -> np.ndarray:
    return np.maximum((word_counts + PASSAGE_WORDS - 1) // PASSAGE_WORDS, 1)


def _compute_bag_sizes(texts: pa.StringArray) -> np.ndarray:
    return _count_passages(arrays.split_words(texts)[1])


def _extract_flat_features(texts: pa.StringArray) -> list:
    passages, bag_sizes = extract_passage_features(texts)
    return [
        arrays.to_list_array(
            passages.astype(np.float32).ravel(), bag_sizes * _NUM_FEATURES
        )
    ]


def _lag_within_groups(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.roll(values, 1) * (arrays.counts_to_local_indices(counts) > 0)


def _flag_repeats(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    keys = pa.array(hashes + groups.astype(np.uint64) * arrays.GOLDEN_RATIO_64)
    # Dictionary indices follow first appearance, so only a new value raises the running maximum.
    running_max = np.maximum.accumulate(keys.dictionary_encode().indices.to_numpy())
    return np.diff(running_max, prepend=-1) == 0


def _select_within_budget(bags: pa.Table, budget_per_class: int) -> pa.Table:
    """Greedily select bags that fit their class's passage budget and return their ``draw`` keys."""
    remaining = [budget_per_class, budget_per_class]
    selected_draws = []
    for bag in bags.to_pylist():
        if bag["size"] <= remaining[bag["label"]]:
            remaining[bag["label"]] -= bag["size"]
            selected_draws.append(bag["draw"])
    return pa.table({"draw": pa.array(selected_draws, pa.int64())})


def _train(
    passages: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> AttentionModel:
    rng = np.random.default_rng(0)
    model = AttentionModel(
        encoder=rng.normal(0, 0.3, (_NUM_FEATURES, _HIDDEN)),
        encoder_bias=np.zeros(_HIDDEN),
        content=rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, _GATES)),
        gate=rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, _GATES)),
        attention=rng.normal(0, _GATES**-0.5, _GATES),
        output=np.zeros(_HIDDEN),
        output_bias=np.zeros(1),
    )
    optimizer = Adam(model, _RATE, _STEPS)
    bag_offsets = arrays.counts_to_offsets(bag_sizes)
    for batch in sample_balanced_batches(labels, _STEPS, _BATCH):
        rows = np.repeat(
            bag_offsets[batch], bag_sizes[batch]
        ) + arrays.counts_to_local_indices(bag_sizes[batch])
        grads = model.gradients(
            passages[rows].astype(np.float64), bag_sizes[batch], labels[batch]
        )
        optimizer.step([grad + _DECAY * weight for grad, weight in zip(grads, model)])
    return model
