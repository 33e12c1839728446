"""Tests for recall and exact cosine scores in hash-prefix forest nearest-neighbour search."""

import math
from itertools import product

import numpy as np
import pytest

from starmart.llm.neighbours import nearest_neighbours
from starmart.llm.prefix_forest import PrefixForest
from tests.support import create_dataframe, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, shard string, score string"


def test_recall_against_brute_force_on_random_vectors(spark):
    vectors = np.random.default_rng(4).normal(size=(3_000, 48))
    vectors_df = create_dataframe(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    queries_df = vectors_df.where("vec_id % 20 = 0")
    neighbours = collect_rows(
        nearest_neighbours(
            vectors_df, queries_df, 5, shard_rows=2_000, block_queries=100
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    assert sorted(row[:2] for row in neighbours) == list(
        product(range(0, 3_000, 20), range(1, 6))
    )
    assert all(
        score == pytest.approx(cosines[q, v], 1e-12) for q, _, v, score in neighbours
    )
    assert (
        np.mean([v in np.argsort(-cosines[q])[1:6] for q, _, v, _ in neighbours])
        >= 0.95
    )


def test_search_stops_early_when_neighbours_are_close():
    rng = np.random.default_rng(5)
    centres = np.repeat(rng.normal(size=(500, 32)), 10, axis=0)
    vectors = centres + rng.normal(0, 0.2, centres.shape)
    ids = np.arange(5_000)
    result = PrefixForest(ids, vectors, 32).search(ids[:1], vectors[:1], 5, 0.95)
    assert len(result.ids) == 5 and set(result.ids) < set(range(1, 10))
    assert result.compared < 100


def test_batch_search_matches_single_query_searches():
    ids = np.arange(900)
    vectors = np.random.default_rng(6).normal(size=(900, 16))
    vectors[::3] = vectors[0]
    forest = PrefixForest(ids, vectors, 16)
    batch_result = forest.search(ids[:20], vectors[:20], 5, 0.9)
    single_results = [forest.search(ids[[i]], vectors[[i]], 5, 0.9) for i in range(20)]
    assert list(batch_result.ids) == [
        vec_id for result in single_results for vec_id in result.ids
    ]
    assert batch_result.compared == sum(result.compared for result in single_results)
    assert list(single_results[3].ids) == [0, 6, 9, 12, 15]


def test_ranks_cosines_that_differ_below_float32_precision():
    rng = np.random.default_rng(7)
    cosines = 0.3 + 1e-10 * np.arange(400)
    orthogonal_components = rng.normal(size=(400, 23))
    orthogonal_components *= (
        np.sqrt(1 - cosines**2) / np.linalg.norm(orthogonal_components, axis=1)
    )[:, None]
    rotation, _ = np.linalg.qr(rng.normal(size=(24, 24)))
    forest = PrefixForest(
        np.arange(400), np.column_stack([cosines, orthogonal_components]) @ rotation, 8
    )
    result = forest.search(np.array([-1]), rotation[:1], 5, recall=1.0)
    assert list(result.ids) == [399, 398, 397, 396, 395]


def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (5, [1, 0]),
        (9, [2, 0]),
        (3, [1e200, 0]),
        (3, [1e200, 0]),
        (4, [-1, 0]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        (None, [1, 0]),
        (20, [1, 0, 0]),
    ]
    vectors_df = create_dataframe(spark, VECTOR_SCHEMA, rows)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 5 or vec_id >= 10"), 5
    )
    assert collect_rows(neighbours_df) == [
        (5, 1, 3, 1.0),
        (5, 2, 9, 1.0),
        (5, 3, 4, -1.0),
    ]


def test_empty_or_single_vector_input_returns_no_neighbours(spark):
    empty_df = create_dataframe(spark, VECTOR_SCHEMA, [])
    single_vector_df = create_dataframe(spark, VECTOR_SCHEMA, [(1, [1])])
    assert nearest_neighbours(empty_df, single_vector_df, 5).isEmpty()
    assert nearest_neighbours(single_vector_df, empty_df, 5).isEmpty()
    assert nearest_neighbours(single_vector_df, single_vector_df, 5).isEmpty()
