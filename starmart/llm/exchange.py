"""Exchange clustering: reassign items between classes to maximize class bigram likelihood.

The objective is that of Brown et al., "Class-Based n-gram Models of Natural Language" (1992).
The work is distributed as in Uszkoreit and Brants, "Distributed Word Clustering for Large Scale
Class-Based Language Modeling in Machine Translation" (2008): in each step every shard reassigns a
subset of its items against a local copy of the class counts, and the updates are then merged.
Each shard sends its assignments to the shards that hold neighbouring items, so only the class
pair counts are collected on the driver.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    to_binary_array,
    get_utf8_buffers,
    mix64,
    narrowed,
    counts_to_offsets,
    counts_to_parent_indices,
    pack_table,
    unpack_columns,
)
from starmart.llm.tasks import Columns, ship_library
from starmart.sinks.scratch import Scratch, cached

SWEEPS = 4

_MIN_SHARDS = 24
_TOKENS_PER_SHARD = 2**20
_STEPS_PER_SWEEP = 3
# Batches of items reassigned together are limited by share of all tokens and by item count.
_BATCH_SHARE, _BATCH_ITEMS = 2**-12, 256
_PACKED_SCHEMA = "shard long, rows binary"
_MESSAGE_SCHEMA = "shard long, sender long, rows binary"
_SHARD_SCHEMA = "shard long, contexts array<binary>, bigrams binary, items binary, routes binary, start binary"


class Clustering(NamedTuple):
    """The ``class`` assigned to each ``item``, and the matrix of class bigram counts."""

    classes: DataFrame
    pairs: np.ndarray


def get_shard_count(num_tokens: int) -> int:
    """Return a shard count that keeps shard size bounded as the corpus grows."""
    return max(_MIN_SHARDS, -(-num_tokens // _TOKENS_PER_SHARD))


def count_bigrams(first: np.ndarray, second: np.ndarray, shards: int) -> Columns:
    """Return bigram counts as ``shard`` and packed ``rows``, hash-partitioned by bigram."""
    pairs, counts = np.unique(_pack_int32_pairs(first, second), return_counts=True)
    table = pa.table({"pair": pairs, "count": narrowed(counts)})
    return _partition_by_shard(table, mix64(pairs.view(np.uint64)) % shards)


def cluster_by_exchange(
    bigrams: DataFrame, shards: int, classes: int, sweeps: int = SWEEPS
) -> Clustering:
    """Cluster the items in ``count_bigrams`` output, with ids in descending frequency order.

    Item 0 marks text boundaries and is the only member of class 0. Concurrent reassignments can
    cancel each other's gains, so the best assignment across all steps is returned.
    """
    ship_library(bigrams.sparkSession)
    num_partitions = max(
        bigrams.sparkSession.sparkContext.defaultParallelism, shards // 4
    )
    class_dtype = np.min_scalar_type(classes)
    contexts = (
        bigrams.groupBy("shard")
        .applyInArrow(
            lambda counts: _build_bigram_contexts(counts, shards), _PACKED_SCHEMA
        )
        .groupBy("shard")
        .applyInArrow(lambda table: _build_shard(table, shards, classes), _SHARD_SCHEMA)
    )
    # Materialize before caching so the cache does not retain the upstream shuffles.
    with (
        Scratch("classes") as scratch,
        cached(
            scratch.write(contexts).repartition(num_partitions, "shard")
        ) as shards_df,
    ):

        def map_shards(
            messages: DataFrame, func: Callable, schema: str, *exprs: str
        ) -> DataFrame:
            def process_shard(shard: pa.Table, received: pa.Table) -> pa.Table:
                payloads = (
                    received.sort_by("sender")["rows"]
                    .combine_chunks()
                    .cast(pa.binary())
                )
                return func(shard, get_utf8_buffers(payloads)[0].view(class_dtype))

            grouped_messages = messages.repartition(num_partitions, "shard").groupBy(
                "shard"
            )
            grouped_shards = shards_df.selectExpr("shard", *exprs).groupBy("shard")
            return grouped_shards.cogroup(grouped_messages).applyInArrow(
                process_shard, schema
            )

        def collect_pair_counts(messages: DataFrame) -> np.ndarray:
            count_pairs = partial(_count_class_pairs, classes=classes)
            partial_counts = map_shards(
                messages, count_pairs, "cell long, n double", "bigrams"
            )
            cells, counts = partial_counts.groupBy("cell").sum("n").toArrow().columns
            pairs = np.zeros((classes, classes))
            pairs.flat[cells.to_numpy()] = counts.to_numpy()
            return pairs

        messages = scratch.write(
            shards_df.selectExpr("shard", "shard as sender", "start as rows")
        )
        pairs = collect_pair_counts(messages)
        best = messages, pairs
        for step in range(sweeps * _STEPS_PER_SWEEP):
            turn = step % _STEPS_PER_SWEEP
            reassign = partial(
                _reassign_shard_items, pairs=pairs, shards=shards, turn=turn
            )
            exprs = f"contexts[{turn}] as contexts", "items", "routes"
            messages = scratch.write(
                map_shards(messages, reassign, _MESSAGE_SCHEMA, *exprs)
            )
            pairs = collect_pair_counts(messages)
            best = max(
                best, (messages, pairs), key=lambda state: log_likelihood(state[1])
            )
        assignments = map_shards(
            best[0], _get_shard_assignments, "item int, class int", "items"
        )
        return Clustering(Scratch("item-classes").write(assignments), best[1])


def log_likelihood(pairs: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log-likelihood."""
    return _x_log_x(pairs).sum() - sum(
        _x_log_x(pairs.sum(axis)).sum() for axis in (0, 1)
    )


def _pack_int32_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


def _unpack_int32_pairs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (values >> 32).astype(np.int32), values.astype(np.int32)


def _partition_by_shard(table: pa.Table, shard: np.ndarray) -> Columns:
    """Return the ids of non-empty shards and the packed rows of each, preserving row order."""
    shard = narrowed(shard)
    table, sizes = table.take(np.argsort(shard, kind="stable")), np.bincount(shard)
    offsets = counts_to_offsets(sizes)
    shard_ids = np.flatnonzero(sizes)
    return [
        shard_ids,
        [pack_table(table.slice(offsets[i], sizes[i])) for i in shard_ids],
    ]


def _build_bigram_contexts(counts: pa.Table, shards: int) -> pa.Table:
    """Sum bigram counts and emit each item's successors (side 0) and predecessors (side 1)."""
    pairs, partial_counts = unpack_columns(counts["rows"])
    pairs, inverse = np.unique(pairs, return_inverse=True)
    first, second = _unpack_int32_pairs(pairs)
    contexts = {
        "item": np.concatenate([first, second]),
        "side": np.int8([0, 1]).repeat(len(pairs)),
        "other": np.concatenate([second, first]),
        "count": np.tile(narrowed(np.bincount(inverse, partial_counts)), 2),
    }
    return pa.table(
        _partition_by_shard(pa.table(contexts), contexts["item"] % shards),
        ["shard", "rows"],
    )


def _build_shard(packed_contexts: pa.Table, shards: int, classes: int) -> pa.Table:
    """Build a shard's contexts, bigrams, items, routing table and initial class assignments.

    Items and their neighbours get local indices, ordered by shard and item id. Adjacency is
    symmetric, so incoming messages concatenated by sender line up with those indices.
    Contexts are packed by sweep step, so each step unpacks only the ones it needs.
    """
    item, side, other, count = unpack_columns(packed_contexts["rows"])
    encoded = pa.array(np.concatenate([item, other])).dictionary_encode()
    item_ids = encoded.dictionary.to_numpy()
    item_ids, inverse = np.unique(
        _pack_int32_pairs(item_ids % shards, item_ids), return_inverse=True
    )
    shard_ids, item_ids = _unpack_int32_pairs(item_ids)
    item, other = np.split(inverse.astype(np.int32)[encoded.indices.to_numpy()], 2)
    owned_idx = np.flatnonzero(shard_ids == packed_contexts["shard"][0].as_py())
    routes = np.concatenate(
        [
            _pack_int32_pairs(shard_ids[other], item),
            _pack_int32_pairs(shard_ids[owned_idx], owned_idx),
        ]
    )
    contexts = pa.table({"item": item, "side": side, "other": other, "count": count})
    contexts = contexts.take(
        np.argsort(narrowed(2 * (item - owned_idx[0]) + side), kind="stable")
    )
    steps = _assign_sweep_steps(item_ids, shards)[contexts["item"].to_numpy()]
    by_step = [
        pack_table(contexts.filter(steps == step)) for step in range(_STEPS_PER_SWEEP)
    ]
    routes.sort()
    initial_classes = np.where(item_ids > 0, 1 + (item_ids - 1) % (classes - 1), 0)
    tables = {
        "bigrams": contexts.drop_columns("side").filter(
            contexts["side"].to_numpy() == 0
        ),
        "items": pa.table({"item": item_ids[owned_idx], "place": owned_idx}),
        "routes": pa.table(
            list(_unpack_int32_pairs(routes[_find_run_starts(routes)])), ["to", "place"]
        ),
    }
    packed_columns = {name: [pack_table(table)] for name, table in tables.items()}
    packed_columns["start"] = [
        initial_classes.astype(np.min_scalar_type(classes)).tobytes()
    ]
    return pa.table(
        {"shard": packed_contexts["shard"][:1], "contexts": [by_step], **packed_columns}
    )


def _assign_sweep_steps(items: np.ndarray, shards: int) -> np.ndarray:
    """Return the sweep step in which each item may be reassigned. Item 0 is never scheduled."""
    return np.where(items > 0, items // shards % _STEPS_PER_SWEEP, _STEPS_PER_SWEEP)


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _get_shard_assignments(shard: pa.Table, assigned: np.ndarray) -> pa.Table:
    items, local_idx = unpack_columns(shard["items"])
    return pa.table({"item": items, "class": assigned[local_idx].astype(np.int32)})


def _count_class_pairs(shard: pa.Table, assigned: np.ndarray, classes: int) -> pa.Table:
    item, other, count = unpack_columns(shard["bigrams"])
    cells = assigned.take(item) * np.int64(classes) + assigned.take(other)
    counts = np.bincount(cells, count)
    return pa.table({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})


def _reassign_shard_items(
    shard: pa.Table, received: np.ndarray, pairs: np.ndarray, shards: int, turn: int
) -> pa.Table:
    """Move the items of sweep step ``turn`` to their best class and emit the shard's assignments."""
    assigned = received.astype(np.int64)
    pairs = pairs.copy()
    items, local_idx = unpack_columns(shard["items"])
    is_scheduled = np.zeros(len(assigned), bool)
    is_scheduled[local_idx] = _assign_sweep_steps(items, shards) == turn
    item, side, other, count = unpack_columns(shard["contexts"])
    starts = _find_run_starts(item)
    other = other.astype(np.int64)
    count = count.astype(np.float64)
    batch_ids = np.cumsum(np.add.reduceat(count, starts)) // (
        _BATCH_SHARE * pairs.sum()
    )
    batch_ids += np.arange(len(starts)) // _BATCH_ITEMS
    for start, end in pairwise(
        [*starts[np.diff(batch_ids, prepend=-1) > 0], len(item)]
    ):
        batch = item[start:end]
        neighbours = other[start:end]
        in_batch = (
            is_scheduled[neighbours]
            & (neighbours >= batch[0])
            & (neighbours <= batch[-1])
        )
        _reassign_batch(
            assigned,
            pairs,
            batch,
            side[start:end],
            neighbours,
            count[start:end],
            in_batch,
        )
    targets, local_idx = unpack_columns(shard["routes"])
    starts = _find_run_starts(targets)
    sizes = np.diff(starts, append=len(targets))
    payloads = to_binary_array(assigned.astype(received.dtype).take(local_idx), sizes)
    targets = targets[starts].astype(np.int64)
    return pa.table(
        {
            "shard": targets,
            "sender": shard["shard"].to_pylist() * len(targets),
            "rows": payloads,
        }
    )


def _reassign_batch(
    assigned: np.ndarray,
    pairs: np.ndarray,
    item: np.ndarray,
    side: np.ndarray,
    other: np.ndarray,
    count: np.ndarray,
    in_batch: np.ndarray,
) -> None:
    """Reassign a batch of items, updating ``assigned`` and ``pairs`` in place."""
    classes = len(pairs)
    starts = _find_run_starts(item)
    batch_items = item[starts]
    rows = counts_to_parent_indices(np.diff(starts, append=len(item)))
    self_loop_idx = np.flatnonzero(other == item)
    cells = (2 * rows + side) * classes + assigned[other]
    context_counts = np.bincount(cells, count, len(batch_items) * 2 * classes).reshape(
        -1, 2, classes
    )
    context_counts.flat[cells[self_loop_idx]] -= count[self_loop_idx]
    self_loops = (
        np.bincount(rows[self_loop_idx], count[self_loop_idx], len(batch_items)) / 2
    )
    current_class = assigned[batch_items]
    row_idx = np.arange(len(batch_items))
    gains = _compute_gains(
        pairs, current_class, context_counts[:, 0], context_counts[:, 1], self_loops
    )
    best_class = 1 + np.argmax(gains[:, 1:], axis=1)
    should_move = gains[row_idx, best_class] > gains[row_idx, current_class] + 1e-6
    if not should_move.any():
        return
    affected_idx = np.flatnonzero(should_move[rows] | in_batch)
    # A bigram with both items in the batch appears once per side, so halve its weight.
    weights = count[affected_idx] / (1 + in_batch[affected_idx])
    items = item[affected_idx]
    neighbours = other[affected_idx]
    is_predecessor = side[affected_idx] > 0
    first = np.where(is_predecessor, neighbours, items)
    second = np.where(is_predecessor, items, neighbours)

    def count_affected_pairs() -> np.ndarray:
        cells = assigned[first] * classes + assigned[second]
        return np.bincount(cells, weights, classes**2).reshape(classes, classes)

    pairs -= count_affected_pairs()
    assigned[batch_items[should_move]] = best_class[should_move]
    pairs += count_affected_pairs()


def _compute_gains(
    pairs: np.ndarray,
    current_class: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gain of adding each item to each class after removing it."""
    is_current = current_class[:, None] == np.arange(len(pairs))
    diag_counts = next_counts + prev_counts + self_loops[:, None]
    token_counts = (next_counts.sum(axis=1) + self_loops)[:, None]
    # Every token starts one bigram and ends another, so row and column marginals are equal.
    return (
        _compute_row_gains(pairs, is_current, next_counts, prev_counts)
        + _compute_row_gains(pairs.T, is_current, prev_counts, next_counts)
        + _x_log_x_delta(np.diag(pairs) - is_current * diag_counts, diag_counts)
        - 2
        * _x_log_x_delta(pairs.sum(axis=1) - is_current * token_counts, token_counts)
    )


def _compute_row_gains(
    pairs: np.ndarray,
    is_current: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
) -> np.ndarray:
    """Compute the off-diagonal gain in each class's row from each item's successor classes."""
    items, next_class = np.nonzero((next_counts > 0) | is_current)
    row_idx = np.arange(len(items))
    current_class = is_current.argmax(axis=1)[items]
    delta = next_counts[items, next_class]
    # Outside an item's current class the gain depends only on (count, column), so compute it once.
    unique_keys, inverse = np.unique(
        delta.astype(np.int64) * len(pairs) + next_class, return_inverse=True
    )
    counts, columns = np.divmod(unique_keys, len(pairs))
    by_column = np.ascontiguousarray(pairs.T)
    unique_gains = _x_log_x(by_column[columns] + counts[:, None].astype(np.float64))
    unique_gains -= _x_log_x(by_column)[columns]
    gains = unique_gains.take(inverse, axis=0)
    gains[row_idx, current_class] = _x_log_x_delta(
        pairs[current_class, next_class] - delta, delta
    )
    same_class_idx = np.flatnonzero((next_class == current_class) & (delta > 0))
    gains[same_class_idx] = _x_log_x_delta(
        by_column[current_class[same_class_idx]] - prev_counts[items[same_class_idx]],
        delta[same_class_idx, None],
    )
    gains[row_idx, next_class] = 0
    return np.add.reduceat(gains, _find_run_starts(items))


def _x_log_x_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + delta) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    values = np.maximum(counts, 1.0)
    return np.multiply(counts, np.log(values, out=values), out=values)
