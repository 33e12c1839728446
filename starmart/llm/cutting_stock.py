"""Column generation solver for the cutting-stock problem on a histogram of lengths.

See Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem" (1961). The
linear program has one row per distinct length, so its size depends on the capacity alone.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = tuple[int, ...]

OPTIMALITY_GAP = 1e-4
MAX_PRICING_ROUNDS = 300

_COLUMNS_PER_PRICING = 200
_EPSILON = 1e-7


def plan_patterns(demand: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return how many times to use each cutting pattern to meet the demand exactly.

    The LP solution is rounded down. Patterns are then rounded up, largest fractional part first,
    while enough demand remains. The few remaining pieces are packed greedily, longest first.
    """
    remaining, plan = Counter(demand), Counter()

    def apply_pattern(pattern: Pattern, max_uses: int) -> None:
        piece_counts = Counter(pattern)
        uses = min(
            max_uses,
            *(remaining[length] // count for length, count in piece_counts.items()),
        )
        plan[pattern] += uses
        remaining.subtract(
            {length: count * uses for length, count in piece_counts.items()}
        )

    lp_solution = solve_relaxation(demand, capacity)
    for pattern, amount in lp_solution.items():
        apply_pattern(pattern, int(amount))
    for pattern in sorted(lp_solution, key=lambda pattern: -(lp_solution[pattern] % 1)):
        apply_pattern(pattern, 1)
    while lengths := sorted(+remaining):
        apply_pattern(_fill_longest_first(lengths, capacity, remaining), 1)
    return +plan


def solve_relaxation(
    demand: Mapping[int, int],
    capacity: int,
    gap: float = OPTIMALITY_GAP,
    max_rounds: int = MAX_PRICING_ROUNDS,
) -> dict[Pattern, float]:
    """Solve the LP relaxation for fractional pattern counts that minimize the number of sequences.

    Uses the revised simplex method, generating entering columns from a knapsack over the dual
    prices. Stops within ``gap`` of a lower bound, or after ``max_rounds`` pricing rounds. Every
    basis meets the full demand, so stopping early can only add padding.
    """
    if not demand:
        return {}
    lengths = np.array(sorted(demand))
    # Perturb the demand slightly to avoid stalling on degenerate pivots.
    perturbation = np.random.default_rng(0).uniform(1e-5, 2e-5, len(lengths))
    perturbed_demand = np.array([demand[length] for length in lengths]) + perturbation
    basis = _Basis(lengths, perturbed_demand, capacity)
    lower_bound = lengths @ perturbed_demand / capacity
    for _ in range(max_rounds):
        best_value, columns = _solve_pricing_problem(lengths, basis.prices, capacity)
        num_sequences = basis.amounts.sum()
        lower_bound = max(lower_bound, num_sequences / best_value)
        if num_sequences <= lower_bound * (1 + gap + _EPSILON):
            break
        for pattern in columns:
            basis.offer(pattern)
    return dict(zip(basis.patterns, basis.amounts.clip(0).tolist()))


class _Basis:
    """A simplex basis of one pattern per length, with its inverse, amounts and dual prices."""

    def __init__(self, lengths: np.ndarray, demand: np.ndarray, capacity: int):
        """Build a greedy basis. Each pattern exhausts one length, so the matrix is triangular."""
        self._lengths, self.patterns = lengths, []
        remaining = demand.copy()
        available = lengths.tolist()
        matrix = np.zeros((len(lengths), len(lengths)))
        for column in matrix.T:
            self.patterns.append(_fill_longest_first(available, capacity))
            np.add.at(column, np.searchsorted(lengths, self.patterns[-1]), 1)
            rows = np.flatnonzero(column)
            limiting_row = rows[np.argmin(remaining[rows] / column[rows])]
            remaining -= column * (remaining[limiting_row] / column[limiting_row])
            available.remove(lengths[limiting_row])
        self._inverse = np.linalg.inv(matrix)
        self.amounts = self._inverse @ demand
        self.prices = self._inverse.sum(axis=0)

    def offer(self, pattern: Pattern) -> None:
        """Pivot the pattern into the basis if its reduced cost is negative."""
        rows = np.searchsorted(self._lengths, pattern)
        gain = self.prices[rows].sum() - 1
        if gain <= _EPSILON:
            return
        direction = self._inverse[:, rows].sum(axis=1)
        eligible_rows = np.flatnonzero(direction > _EPSILON)
        leaving = eligible_rows[
            np.argmin(self.amounts[eligible_rows] / direction[eligible_rows])
        ]
        step = self.amounts[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
        self._inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        self.amounts -= step * direction
        self.prices = self.prices - gain * pivot_row
        self._inverse[leaving], self.amounts[leaving] = pivot_row, step
        self.patterns[leaving] = pattern


def _solve_pricing_problem(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, Iterator[Pattern]]:
    """Solve the unbounded knapsack and return its optimal value and the top candidate patterns.

    Each candidate is the best pattern that contains a particular length.
    """
    best_values = np.zeros(capacity + 1)
    last_piece = [0] * (capacity + 1)
    for size in range(lengths[0], capacity + 1):
        num_feasible = np.searchsorted(lengths, size, "right")
        options = prices[:num_feasible] + best_values[size - lengths[:num_feasible]]
        # Break ties in favor of the longest piece to conserve scarce short pieces.
        choice = np.flatnonzero(options >= options.max() - _EPSILON**1.5)[-1]
        if options[choice] > _EPSILON:
            best_values[size], last_piece[size] = options[choice], int(lengths[choice])

    def reconstruct_pattern(length: int) -> Pattern:
        pattern, remaining = [length], capacity - length
        while last_piece[remaining]:
            pattern.append(last_piece[remaining])
            remaining -= last_piece[remaining]
        return tuple(sorted(pattern, reverse=True))

    pattern_values = prices + best_values[capacity - lengths]
    top_indices = np.argsort(-pattern_values, kind="stable")[:_COLUMNS_PER_PRICING]
    return pattern_values.max(), map(reconstruct_pattern, lengths[top_indices].tolist())


def _fill_longest_first(
    lengths: list[int], capacity: int, supply: Mapping[int, int] | None = None
) -> Pattern:
    """Greedily pack a sequence with the longest available pieces. ``lengths`` must be sorted."""
    pattern = []
    remaining = capacity
    index = len(lengths)
    while index := bisect_right(lengths, remaining, hi=index):
        index -= 1
        length = lengths[index]
        count = (
            remaining // length
            if supply is None
            else min(remaining // length, supply[length])
        )
        pattern += [length] * count
        remaining -= length * count
    return tuple(pattern)
