"""An LSH forest for cosine nearest-neighbour search over one shard of vectors.

See Bawa, Condie and Ganesan, "LSH Forest" (2005). Each tree is a sorted array of 64-bit hashes,
where each bit records which side of a random hyperplane a vector lies on. A search descends to the
longest prefix the query shares with any hash, then ascends all trees together to the next prefix
that matches more hashes. It uses the stopping rule of Aumüller et al., "PUFFINN" (2019): stop once a
vector closer than the current results would have been found with the target probability.
"""

from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import counts_to_offsets, counts_to_local_indices

BITS = 64

_SUFFIX_MASKS = np.array(
    [2 ** (BITS - depth) - 1 for depth in range(BITS + 1)], np.uint64
)
_VALUES_PER_STEP = 2**16


class Neighbours(NamedTuple):
    """Search results, one entry per neighbour, and the total number of pairs ``compared``."""

    query_ids: np.ndarray
    ids: np.ndarray
    cosines: np.ndarray
    compared: int


class PrefixForest:
    """An LSH forest index over finite, non-zero vectors of equal dimension with unique ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, num_trees: int):
        self._ids, self._vectors = ids, _Vectors(vectors)
        planes = np.random.default_rng(0).normal(
            size=(num_trees, vectors.shape[1], BITS)
        )
        self._planes = planes.astype(np.float32)
        hashes = self._strings_of(self._vectors)
        self._rows = np.argsort(hashes, axis=1)
        self._strings = np.take_along_axis(hashes, self._rows, axis=1)

    def search(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, recall: float
    ) -> Neighbours:
        """Find the approximate ``k`` nearest neighbours of each query, excluding its own id.

        Each query tracks its own depth and terminates independently. Memory is proportional to
        the number of queries times the shard size.
        """
        queries = _Vectors(vectors)
        hashes = self._strings_of(queries)
        lows = np.array(
            [
                tree.searchsorted(query_hashes)
                for tree, query_hashes in zip(self._strings, hashes)
            ]
        )
        highs = lows.copy()
        is_seen = self._ids == ids[:, None]
        best = np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0)
        thresholds = np.full(len(ids), -np.inf)
        num_compared = 0
        while True:
            depths = self._next_depths(hashes, lows, highs)
            meets_recall = self._chance_to_meet(thresholds, depths + 1) >= recall
            active = np.flatnonzero((depths >= 0) & ~meets_recall)
            if not len(active):
                query_rows, rows, cosines = best
                return Neighbours(
                    ids[query_rows], self._ids[rows], cosines, num_compared
                )
            is_new = (
                self._ascend(hashes, lows, highs, active, depths[active])
                & ~is_seen[active]
            )
            is_seen[active] |= is_new
            active_indices, rows = np.divmod(np.flatnonzero(is_new), len(self._ids))
            num_compared += len(rows)
            candidates = queries.rivals(
                active[active_indices], self._vectors, rows, thresholds
            )
            query_rows, rows, cosines = map(np.concatenate, zip(best, candidates))
            order = np.lexsort((self._ids[rows], -cosines, query_rows))
            ranks = counts_to_local_indices(np.bincount(query_rows))
            top_k = order[ranks < k]
            kth = order[ranks == k - 1]
            best = query_rows[top_k], rows[top_k], cosines[top_k]
            thresholds[query_rows[kth]] = cosines[kth]

    def _strings_of(self, vectors: "_Vectors") -> np.ndarray:
        sign_bits = [
            np.packbits(vectors.units @ planes > 0, axis=1) for planes in self._planes
        ]
        return np.array(sign_bits).view(">u8")[:, :, 0].astype(np.uint64)

    def _next_depths(
        self, hashes: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> np.ndarray:
        """Return each query's max common prefix length with a hash outside its ranges, or -1."""
        adjacent = np.stack([lows - 1, highs])
        clipped = adjacent.clip(0, len(self._ids) - 1)
        diff_bits = np.take_along_axis(self._strings[None], clipped, axis=2) ^ hashes
        prefix_lengths = BITS - _SUFFIX_MASKS[::-1].searchsorted(diff_bits)
        return np.where(adjacent == clipped, prefix_lengths, -1).max(axis=(0, 1))

    def _ascend(
        self,
        hashes: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        active: np.ndarray,
        depths: np.ndarray,
    ) -> np.ndarray:
        """Widen the ``active`` queries' ranges in place and return a mask of the added rows."""
        is_added = np.zeros((len(active), len(self._ids)), bool)
        suffix_masks = _SUFFIX_MASKS[depths]
        query_offsets = np.tile(len(self._ids) * np.arange(len(active)), 2)
        for tree, query_hashes in enumerate(hashes[:, active]):
            low = self._strings[tree].searchsorted(query_hashes & ~suffix_masks, "left")
            high = self._strings[tree].searchsorted(
                query_hashes | suffix_masks, "right"
            )
            starts = np.concatenate([low, highs[tree, active]])
            sizes = np.concatenate([lows[tree, active], high]) - starts
            offsets = counts_to_offsets(sizes)
            new_positions = np.repeat(starts - offsets[:-1], sizes) + np.arange(
                offsets[-1]
            )
            is_added.ravel()[
                np.repeat(query_offsets, sizes) + self._rows[tree].take(new_positions)
            ] = True
            lows[tree, active], highs[tree, active] = low, high
        return is_added

    def _chance_to_meet(self, cosines: np.ndarray, depths: np.ndarray) -> np.ndarray:
        bit_collision_prob = 1 - np.arccos(cosines.clip(-1, 1)) / np.pi
        return 1 - (1 - bit_collision_prob**depths) ** len(self._planes)


class _Vectors:
    """Vectors stored as float64 for exact cosines and as float32 unit vectors (``units``)."""

    def __init__(self, vectors: np.ndarray):
        # Scaling by powers of two preserves cosines and prevents overflow when squaring.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        self.exact = np.ldexp(vectors, -exponents)
        self.norms = np.sqrt((self.exact**2).sum(axis=1))
        self.units = (self.exact / self.norms[:, None]).astype(np.float32)

    def rivals(
        self,
        query_rows: np.ndarray,
        shard: "_Vectors",
        rows: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate pairs that may reach their query's threshold, with exact cosines.

        A pair is pruned only if it misses the threshold by more than the float32 error bound.
        """
        tolerance = (self.units.shape[1] + 2) * np.finfo(np.float32).eps
        is_candidate = (
            _compute_inner_products(self.units, query_rows, shard.units, rows)
            >= (thresholds - tolerance)[query_rows]
        )
        query_rows = query_rows[is_candidate]
        rows = rows[is_candidate]
        products = _compute_inner_products(self.exact, query_rows, shard.exact, rows)
        return query_rows, rows, products / (self.norms[query_rows] * shard.norms[rows])


def _compute_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner products of row pairs in chunks that fit the CPU cache."""
    products = np.empty(len(left_rows), left.dtype)
    chunk_size = _VALUES_PER_STEP // left.shape[1] + 1
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        operands = left.take(left_rows[chunk], axis=0), right.take(
            right_rows[chunk], axis=0
        )
        products[chunk] = np.einsum("ij,ij->i", *operands)
    return products
