"""Shared training utilities for the text classifiers: stratified sampling and an optimizer."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import deduplicate_by_id, sanitize_text
from starmart.operators.frames import union_all
from starmart.sinks.scratch import Scratch


@contextmanager
def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_per_class: int,
    *,
    fold_copies: bool = False,
) -> Iterator[DataFrame]:
    """Yield ``draw``, ``label`` and ``text`` for at most ``max_per_class`` documents per class.

    ``draw`` is a hash of ``doc_id``; the rows with the smallest hashes are sampled. Labels other
    than 0 and 1, and labels with no matching document, are ignored. Conflicting labels for a
    document resolve to 1. With ``fold_copies``, documents are deduplicated by text before
    sampling and take the majority label, with ties resolving to 1.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    valid_labels = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    if fold_copies:
        valid_labels = (
            valid_labels.join(
                texts.select("doc_id", F.sha2(sanitize_text(), 256).alias("digest")),
                "doc_id",
            )
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), F.avg("label").alias("share"))
            .select("doc_id", (F.col("share") >= 0.5).cast("int").alias("label"))
        )
    else:
        valid_labels = valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    with Scratch("sample") as scratch:
        valid_labels = scratch.write(
            valid_labels.withColumn("draw", F.xxhash64("doc_id"))
        )
        sampled_labels = union_all(
            valid_labels.where(F.col("label") == value)
            .orderBy("draw")
            .limit(max_per_class)
            for value in (0, 1)
        )
        sample = texts.join(F.broadcast(sampled_labels), "doc_id")
        yield scratch.write(
            sample.select("draw", "label", sanitize_text().alias("text"))
        )


def sample_balanced_batches(
    labels: np.ndarray, num_steps: int, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield class-balanced row indices for each step, or nothing if either class is empty."""
    rng = np.random.default_rng(0)
    class_indices = [np.flatnonzero(labels == value) for value in (0, 1)]
    for _ in range(num_steps if all(map(len, class_indices)) else 0):
        yield np.concatenate(
            [rng.choice(indices, batch_size // 2) for indices in class_indices]
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimizer with a learning rate that decays linearly to zero."""

    def __init__(
        self, weights: Sequence[np.ndarray], learning_rate: float, num_steps: int
    ):
        self._weights = weights
        self._rate = learning_rate
        self._steps = num_steps
        self._done = 0
        self._means = [np.zeros_like(weight) for weight in weights]
        self._squares = [np.zeros_like(weight) for weight in weights]

    def step(self, gradients: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Update the weights in place and return the effective step size of each."""
        learning_rate = self._rate * (1 - self._done / self._steps)
        step_sizes = []
        self._done += 1
        moments = zip(self._means, self._squares)
        for weight, grad, (exp_avg, exp_avg_sq) in zip(
            self._weights, gradients, moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            step_sizes.append(
                learning_rate / (np.sqrt(exp_avg_sq / (1 - 0.99**self._done)) + 1e-6)
            )
            weight -= step_sizes[-1] * exp_avg / (1 - 0.9**self._done)
        return step_sizes
