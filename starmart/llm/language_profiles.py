"""Per-language text likelihoods, estimated from counts of hashed byte 4-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    normalize_word_bytes,
    counts_to_offsets,
    sliding_byte_windows,
)
from starmart.llm.corpus import sanitize_text
from starmart.llm.tasks import Columns, in_small_batches, map_batches, iter_text_blocks

# The ISO 639 codes for an undetermined language, and for languages without a code of their own.
UNDETERMINED, MISCELLANEOUS = "und", "mis"
NAMED_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
_NGRAM_BYTES = 4
# Minimum weight of uniform smoothing in each profile, so no n-gram has zero probability.
_MIN_NOISE = 0.02


@dataclass(frozen=True)
class LanguageProfiles:
    """The log-probability of each n-gram hash bucket per language.

    The first language is ``und``, which has a uniform distribution over buckets. It scores
    highest for texts that resemble no known language.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language log-likelihoods and its number of letter bytes.

        Overlapping n-grams cover every byte four times, so the sums are divided by four.
        """
        buckets, counts = _hash_ngrams(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        starts = counts_to_offsets(counts)[:-1]
        for column, profile in zip(sums.T, self.log_probabilities):
            column[counts > 0] = np.add.reduceat(
                profile[buckets], starts[counts > 0], dtype=float
            )
        return sums / _NGRAM_BYTES, counts


@in_small_batches
def fit_language_profiles(
    examples: DataFrame, named_languages: int = NAMED_LANGUAGES
) -> LanguageProfiles:
    """Fit a profile per ``declared`` language from the n-gram counts of every row's ``text``.

    Rows without a declared language are skipped. A crawl contains thousands of spurious tags and
    each profile has a fixed size, so only the ``named_languages`` most frequent tags get their
    own profile, with ties broken alphabetically. All others are pooled under ``mis``.
    """
    examples = examples.where(F.col("declared") != UNDETERMINED)
    tags_by_frequency = (
        examples.groupBy("declared").count().orderBy(F.desc("count"), "declared")
    )
    tags = [tag for tag, _ in tags_by_frequency.take(named_languages + 1)]
    if len(tags) > named_languages:
        tags[-1] = MISCELLANEOUS
    languages = (UNDETERMINED, *sorted(set(tags)))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        histograms = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
        for metadata, texts in iter_text_blocks(batches):
            language_ids = pc.index_in(
                metadata["declared"], value_set=pa.array(languages)
            ).to_numpy()
            for language_id in np.unique(language_ids):
                buckets, _ = _hash_ngrams(texts.filter(language_ids == language_id))
                histograms[language_id] += np.bincount(buckets, minlength=_BUCKETS)
        for language_id, histogram in histograms.items():
            yield language_id * _BUCKETS + np.flatnonzero(histogram), histogram[
                histogram > 0
            ]

    label = F.when(F.col("declared").isin(tags), F.col("declared")).otherwise(
        MISCELLANEOUS
    )
    texts = examples.select(label.alias("declared"), sanitize_text().alias("text"))
    cell_counts = (
        map_batches(texts, count_ngrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    cells, totals = cell_counts.toArrow().columns
    counts = np.zeros((len(languages), _BUCKETS))
    counts.flat[cells.to_numpy()] = totals.to_numpy()
    counts[~counts.any(axis=1)] = 1
    num_ngrams = counts.sum(axis=1, keepdims=True)
    num_distinct = (counts > 0).sum(axis=1, keepdims=True)
    # Witten-Bell smoothing: profiles fitted on little text reserve more mass for unseen n-grams.
    smoothing = np.maximum(num_distinct / (num_distinct + num_ngrams), _MIN_NOISE)
    probabilities = (1 - smoothing) * counts / num_ngrams + smoothing / _BUCKETS
    return LanguageProfiles(languages, np.log(probabilities).astype(np.float32))


def _hash_ngrams(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the n-gram around each letter byte, and the count per text."""
    letters, offsets = normalize_word_bytes(texts)
    is_letter = letters > 0
    ngrams = sliding_byte_windows(letters, _NGRAM_BYTES)[:-1][is_letter[1:]]
    # Fibonacci hashing: the multiplier is approximately 2**32 divided by the golden ratio.
    buckets = (ngrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
    return buckets.astype(np.intp), np.add.reduceat(
        is_letter, offsets[:-1], dtype=np.int64
    )
