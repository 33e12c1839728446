"""Shingling, MinHash labels, and candidate pair generation from sorted labels.

See Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005).
In each tree a set has a label of eight MinHash digits. Two sets with Jaccard similarity ``s``
share a prefix of ``d`` digits with probability ``s**d``, so sorting by label places similar sets
close together. The first four digits are a label's ``region`` (its LSH bucket) and the last four
its ``path``.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm import arrays
from starmart.llm.tasks import Columns

REGION_DIGITS = 4
PATH_DIGITS = 4
LEAF_SIZE = 8

SIGNATURE_SCHEMA = "size long, digest binary, regions array<long>, paths array<int>"
NEIGHBOUR_SCHEMA = "doc_id long, other long, region long, weight double"

_DIGITS = REGION_DIGITS + PATH_DIGITS
_SHINGLES_PER_STEP = 512


def shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``width`` words.

    A text with fewer words yields one shingle, and a text without words yields none.
    """
    words, counts = arrays.split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never cross text boundaries.
    offsets = arrays.counts_to_offsets(counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[np.repeat(offsets[:-1], counts) + arrays.counts_to_local_indices(counts)] = (
        arrays.hash_strings(words)
    )
    hashes = padded[:-width]
    for shift in range(1, width):
        hashes = arrays.mix64(hashes) + padded[shift : shift - width]
    hashes = arrays.mix64(hashes).view(np.int64)
    shingle_counts = np.maximum(counts - width + 1, counts > 0)
    return [
        _deduplicate_sorted(hashes[start : start + count])
        for start, count in zip(offsets, shingle_counts)
    ]


def compute_signatures(sets: list[np.ndarray], trees: int) -> Columns:
    """Compute each set's size, exact-match digest, and MinHash label in every tree."""
    seeds = np.arange(1, trees * _DIGITS + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
    multipliers = arrays.mix64(seeds).astype(np.uint32) | 1
    minhashes = np.full((len(sets), len(multipliers)), 2**32 - 1, np.uint32)
    for signature, shingles in zip(minhashes, sets):
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            chunk = shingles[start : start + _SHINGLES_PER_STEP].astype(np.uint32)
            np.minimum(
                signature, (chunk[:, None] * multipliers).min(axis=0), out=signature
            )
    digits = minhashes.reshape(-1, _DIGITS)
    labels_per_set = np.full(len(sets), trees)
    regions = digits[:, :REGION_DIGITS].astype(np.uint16).view(np.int64).ravel()
    paths = digits[:, REGION_DIGITS:].astype(np.uint8).view(np.int32).ravel()
    return (
        [len(shingles) for shingles in sets],
        [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets],
        arrays.to_list_array(regions, labels_per_set),
        arrays.to_list_array(paths, labels_per_set),
    )


def neighbours(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[Columns]:
    """Scan labels sorted by region and path, yielding candidate pairs and dense-region members.

    Each label's prefix is extended until at most ``LEAF_SIZE`` labels share it. The label is
    paired with those and with the next label in its region, unless their set sizes rule out a
    match. Each pair has the larger id first and the common prefix length as its ``weight``.

    A region that fits in one leaf has all its pairs enumerated. Larger regions are dense, and a
    batch's first and last regions are treated as dense because they may span batches. Their
    members are emitted with ``other`` equal to ``doc_id`` and a centrality ``weight`` that grows
    with the number of labels sharing each of their prefixes.
    """
    for batch in batches:
        region, path, ids, size = (column.to_numpy() for column in batch.columns)
        path_xor = (path[1:] ^ path[:-1]).view(np.uint32)
        equal_digits = sum(path_xor >> (8 * digit) == 0 for digit in range(PATH_DIGITS))
        prefix_len = np.where(
            region[1:] == region[:-1], REGION_DIGITS + equal_digits, 0
        )
        subtree_sizes = [
            _get_run_lengths(prefix_len >= depth)
            for depth in range(REGION_DIGITS, _DIGITS + 1)
        ]
        leaf_depth = REGION_DIGITS + sum(sizes > LEAF_SIZE for sizes in subtree_sizes)
        is_dense = (leaf_depth > REGION_DIGITS) | np.isin(region, region[[0, -1]])
        centrality = np.log(subtree_sizes).sum(axis=0)
        yield ids[is_dense], ids[is_dense], region[is_dense], centrality[is_dense]

        for gap in range(1, min(LEAF_SIZE, len(ids))):
            left = np.flatnonzero(
                prefix_len >= (REGION_DIGITS if gap == 1 else leaf_depth[:-gap])
            )
            min_size, max_size = np.sort([size[left], size[left + gap]], axis=0)
            left = left[100 * min_size >= percent * max_size]
            min_id, max_id = np.sort([ids[left], ids[left + gap]], axis=0)
            yield max_id, min_id, region[left], prefix_len[left].astype(float)
            prefix_len = np.minimum(prefix_len[1:], prefix_len[:-1])


def _get_run_lengths(continues_run: np.ndarray) -> np.ndarray:
    run_ids = arrays.counts_to_offsets(~continues_run)
    return np.bincount(run_ids)[run_ids]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
