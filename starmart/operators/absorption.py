"""Success probabilities of an absorbing Markov chain built from observed transitions.

Every graph goes through the same two steps, neither of which collects states to the driver.

1. Pointer jumping shortcuts paths between states with a low out-degree, so a long chain, such as
   one produced by a crawler or by pagination, takes a logarithmic number of passes.
2. States are partitioned into blocks of similar traffic. Each block Jacobi sweep solves every
   block exactly within a task, given the current estimates for the states outside it. Anderson
   acceleration, a Krylov method, combines recent sweeps so that cycles across blocks also
   converge quickly.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import skew_join
from starmart.sinks.scratch import Scratch

TRANSITION_COLUMNS = ("state", "next_state", "succeeds")

_LOW_OUT_DEGREE = 3
_ANDERSON_DEPTH = 20
_SWEEP_SCHEMA = "state string, results array<double>, residuals array<double>, products array<double>"


def compute_success_probability(
    transitions: DataFrame, *, block_size: int = 512, tolerance: float = 1e-10
) -> DataFrame:
    """Return each ``state`` with its ``success`` probability.

    ``transitions`` has one row per distinct transition from a string ``state`` to a ``next_state``,
    with its ``count``. A null next state terminates the walk, successfully if ``succeeds`` is true.
    Every walk must be able to terminate. Iteration stops once the norm of the relative residuals
    of all states is at most ``tolerance``. The probability is exactly 0 if success is unreachable.
    """
    with Scratch("walk") as scratch:
        transition_probs = _eliminate_chains(
            transitions.withColumnRenamed("count", "share"), scratch
        )
        equations, cross_edges = _build_block_equations(
            transition_probs,
            scratch.write(_assign_blocks(transitions, block_size)),
            scratch,
        )
        sweep_scratch = Scratch("absorption")
        empty_history = F.array().cast("array<double>")
        estimates = equations.select("state").withColumns(
            {"results": empty_history, "residuals": empty_history, "guess": F.lit(0.0)}
        )
        while True:
            sweep_df = sweep_scratch.advance(
                _run_sweep(equations, cross_edges, estimates)
            )
            gram_matrix = _sum_inner_products(sweep_df)
            if not gram_matrix.size or gram_matrix[0, 0] <= tolerance**2:
                success_prob = F.least(F.abs(F.col("results")[0]), F.lit(1.0))
                return sweep_df.select("state", success_prob.alias("success"))
            weighted_results = F.zip_with(
                "results",
                F.lit(_solve_anderson_weights(gram_matrix)),
                lambda a, b: a * b,
            )
            next_guess = F.aggregate(
                weighted_results, F.lit(0.0), lambda acc, x: acc + x
            )
            estimates = sweep_df.drop("products").withColumn("guess", next_guess)


def _normalize_transitions(transitions: DataFrame) -> DataFrame:
    """Normalise ``share`` per state and flag states with a low out-degree as ``has_few_ways``.

    Self-loops are dropped because they delay absorption without changing its outcome.
    """
    edge_weights = (
        transitions.where(
            ~F.col("next_state").eqNullSafe(F.col("state")) & (F.col("share") > 0)
        )
        .groupBy(*TRANSITION_COLUMNS)
        .agg(F.sum("share").alias("share"))
    )
    state_totals = edge_weights.groupBy("state").agg(
        F.sum("share").alias("total"),
        (F.count("next_state") <= _LOW_OUT_DEGREE).alias("has_few_ways"),
    )
    probability = (F.col("share") / F.col("total")).alias("share")
    return skew_join(edge_weights, state_totals, "state").select(
        *TRANSITION_COLUMNS, probability, "has_few_ways"
    )


def _eliminate_chains(transitions: DataFrame, scratch: Scratch) -> DataFrame:
    """Return equivalent transitions in which no low out-degree state leads to another."""
    while True:
        transitions = scratch.advance(_normalize_transitions(transitions))
        low_degree_df = transitions.where("has_few_ways")
        if (
            low_degree_df.select("next_state")
            .distinct()
            .intersect(low_degree_df.select("state"))
            .isEmpty()
        ):
            return transitions
        next_hops = low_degree_df.select(
            F.col("state").alias("next_state"),
            F.struct(*TRANSITION_COLUMNS[1:], "share").alias("onward"),
        )
        target = F.coalesce(
            "onward", F.struct(*TRANSITION_COLUMNS[1:], F.lit(1.0).alias("share"))
        )
        shortcuts = skew_join(low_degree_df, next_hops, "next_state", "left").select(
            "state",
            target["next_state"],
            target["succeeds"],
            F.col("share") * target["share"],
        )
        transitions = (
            transitions.where(~F.col("has_few_ways"))
            .select(*TRANSITION_COLUMNS, "share")
            .union(shortcuts)
        )


def _assign_blocks(transitions: DataFrame, block_size: int) -> DataFrame:
    """Assign each state a ``block`` by traffic, which tends to co-locate states of a busy cycle.

    The global window for the running total has only one row per power of two.
    """
    levels = transitions.groupBy("state").agg(
        F.floor(F.log2(F.sum("count"))).alias("level")
    )
    offset = F.sum("count").over(Window.orderBy(F.desc("level"))) - F.col("count")
    level_offsets = levels.groupBy("level").count().withColumn("above", offset)
    position = F.col("above") + F.pmod(F.xxhash64("state"), "count")
    block = F.floor(position / block_size).alias("block")
    return levels.join(F.broadcast(level_offsets), "level").select("state", block)


def _build_block_equations(
    transition_probs: DataFrame, blocks: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return one within-block equation per state, and the transitions that cross blocks."""
    edges = skew_join(transition_probs, blocks, "state")
    target_blocks = blocks.toDF("next_state", "next_block")
    edges = scratch.write(
        skew_join(
            edges, target_blocks, "next_state", "left", keys_like=transition_probs
        )
    )
    is_same_block = F.col("block").eqNullSafe(F.col("next_block"))
    probability = F.col("share")
    is_success = F.isnull("next_state") & F.col("succeeds")
    equations = edges.groupBy("state", "block").agg(
        F.collect_list(F.when(is_same_block, F.struct("next_state", "share"))).alias(
            "inner"
        ),
        F.sum(F.when(~is_same_block, probability).otherwise(0.0)).alias("leaving"),
        F.sum(F.when(is_success, probability).otherwise(0.0)).alias("winning"),
    )
    cross_edges = edges.where("block != next_block").select(
        "state", "next_state", "share"
    )
    return scratch.write(equations), cross_edges


def _run_sweep(
    equations: DataFrame, cross_edges: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Solve every block once and prepend each state's result and residual to its history.

    In one row per block, ``products`` holds the block's flattened Gram matrix of the latest
    relative residual and the differences between successive residuals.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def solve_block(block: pa.Table) -> pa.Table:
        num_states = len(block)
        inner_edges = block["inner"].combine_chunks()
        target_indices = pc.index_in(
            inner_edges.flatten().field("next_state"), value_set=block["state"]
        )
        matrix = np.column_stack(
            [np.zeros((num_states, num_states)), block["leaving"], block["gain"]]
        )
        np.add.at(
            matrix,
            (inner_edges.value_parent_indices(), target_indices),
            inner_edges.flatten().field("share"),
        )
        # Subtraction-free elimination keeps tiny probabilities accurate and zeros exact.
        for pivot, row in enumerate(matrix):
            row[pivot] = 0
            row /= row[:-1].sum() or 1
            predecessors = np.flatnonzero(matrix[:, pivot])
            matrix[predecessors] += np.outer(matrix[predecessors, pivot], row)
            matrix[predecessors, pivot] = 0

        def prepend_to_history(column: str, latest: np.ndarray) -> np.ndarray:
            history = np.array(block[column].to_pylist())
            return np.column_stack([latest, history[:, :_ANDERSON_DEPTH]])

        result = matrix[:, -1]
        guess = block["guess"].to_numpy()
        results = prepend_to_history("results", result)
        residuals = prepend_to_history("residuals", result - guess)
        scale = np.maximum(abs(result), abs(guess)).clip(min=1e-280)[:, None]
        relative_residuals = (residuals / scale).clip(-1e100, 1e100)
        residual_matrix = np.column_stack(
            [relative_residuals[:, 0], -np.diff(relative_residuals)]
        )
        inner_products = [
            (residual_matrix.T @ residual_matrix).ravel(),
            *[None] * (num_states - 1),
        ]
        output_columns = [
            block["state"],
            list(results),
            list(residuals),
            inner_products,
        ]
        return pa.table(output_columns, ["state", "results", "residuals", "products"])

    target_estimates = estimates.select(F.col("state").alias("next_state"), "guess")
    inflow = (
        skew_join(cross_edges, target_estimates, "next_state")
        .groupBy("state")
        .agg(F.sum(F.col("share") * F.col("guess")).alias("inflow"))
    )
    return (
        equations.join(estimates, "state")
        .join(inflow, "state", "left")
        .withColumn("gain", F.col("winning") + F.coalesce("inflow", F.lit(0.0)))
        .groupBy("block")
        .applyInArrow(solve_block, _SWEEP_SCHEMA)
    )


def _sum_inner_products(sweep_df: DataFrame) -> np.ndarray:
    entries = (
        sweep_df.select(F.posexplode("products")).groupBy("pos").sum("col").collect()
    )
    dim = round(len(entries) ** 0.5)
    return np.array([total for _, total in sorted(entries)]).reshape(dim, dim)


def _solve_anderson_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, that minimise the combined residual of recent sweeps."""
    norms = np.sqrt(np.diag(gram_matrix)[1:]).clip(min=1e-150)
    scaled_gram = gram_matrix[1:, 1:] / np.outer(norms, norms)
    coefficients = (
        np.linalg.lstsq(scaled_gram, gram_matrix[1:, 0] / norms, rcond=1e-13)[0] / norms
    )
    return (-np.diff([1, *coefficients, 0])).astype(float).tolist()
