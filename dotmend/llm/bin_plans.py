"""Plan sequence packing from a length histogram using linear grouping.

This follows Fernandez de la Vega and Lueker (1981). Large lengths are split into groups of equal
cardinality and rounded up to the group maximum. A linear program over these few sizes chooses how
often to use each packing pattern. The actual lengths then replace the rounded sizes, and the small
items are added with best-fit decreasing.

Identical sequences are stored as one run, so the cost depends on capacity and not on corpus size.
"""

from collections import Counter, defaultdict, deque
from dataclasses import dataclass

import numpy as np

# More groups reduce rounding waste, but planning time grows roughly cubically.
DEFAULT_SIZE_GROUPS = 400

# Relative optimality gap at which the linear program stops.
TOLERANCE = 1e-5

_MAX_PIVOTS_PER_SIZE = 50


@dataclass
class PackingRun:
    """A run of ``count`` sequences that each hold the same multiset of item lengths."""

    count: int
    lengths: Counter


def plan_sequences(
    histogram: dict[int, int],
    capacity: int,
    groups: int = DEFAULT_SIZE_GROUPS,
    small_share: float = 0.25,
) -> list[PackingRun]:
    """Pack all items in a histogram, approximately minimizing the number of sequences.

    Args:
        histogram: Item count for each length, from 1 up to the capacity.
        groups: Number of size groups. Rounding adds at most as many sequences as a group has items.
        small_share: Lengths up to this fraction of the capacity are treated as small.
    """
    large_items = {
        n: count
        for n, count in histogram.items()
        if small_share * capacity < n < capacity
    }
    queues = group_linearly(large_items, groups)
    sizes = np.array(list(queues), np.int64)
    demand = np.array(
        [sum(count for _, count in queue) for queue in queues.values()], float
    )
    runs = []
    for pattern, usage in zip(*solve_cutting_stock(sizes, demand, capacity)):
        slots = {int(size): int(n) for size, n in zip(sizes, pattern) if n}
        runs += _fill_slots(slots, int(usage + 1e-6), queues)

    remaining = Counter(
        {n: count for n, count in histogram.items() if n not in large_items}
    )
    for queue in queues.values():
        for length, count in queue:
            remaining[length] += count
    return pack_best_fit(runs, remaining, capacity)


def group_linearly(histogram: dict[int, int], groups: int) -> dict[int, deque]:
    """Map each rounded size to a queue of its ``[length, count]`` pairs, longest first."""
    cardinality = -(-sum(histogram.values()) // groups)
    queues, free_slots = defaultdict(deque), 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            n_assigned = min(count, free_slots)
            queues[size].append([length, n_assigned])
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return queues


def solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns and usage counts that meet the demand with the fewest sequences.

    Uses the simplex method with Gilmore-Gomory column generation: the entering pattern is the one
    with the highest value at the current dual prices. Usage counts may be fractional.
    """
    patterns = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demand slightly, since equal demands cause degenerate pivots.
    usage = basis_inv @ (
        demand + np.random.default_rng(0).random(len(sizes)) * 1e-7 * demand
    )
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes)):
        value, pattern = _solve_knapsack(sizes, basis_inv.sum(axis=0), capacity)
        if value <= 1 + TOLERANCE:
            break
        direction = basis_inv @ pattern
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(usage[candidates] / direction[candidates])]
        pivot_row = basis_inv[leaving] / direction[leaving]
        step = usage[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, pivot_row)
        usage = np.maximum(usage - direction * step, 0)
        basis_inv[leaving], usage[leaving], patterns[leaving] = pivot_row, step, pattern
    return patterns, np.maximum(basis_inv @ demand, 0)


def _solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Solve the unbounded knapsack problem, vectorized over ``min(sizes)`` capacities at a time."""
    # Negative capacities wrap around to the second half of the array, which marks them infeasible.
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    last_item = np.zeros(capacity + 1, np.int64)
    step = sizes.min()
    for start in range(step, capacity + 1, step):
        space = np.arange(start, min(start + step, capacity + 1))
        values = best_value[space[:, None] - sizes] + prices
        last_item[space], best_value[space] = values.argmax(axis=1), values.max(
            axis=1, initial=0
        )
    pattern = np.zeros(len(sizes), np.int64)
    space = capacity
    while best_value[space] > 0:
        pattern[last_item[space]] += 1
        space -= sizes[last_item[space]]
    return best_value[capacity], pattern


def _fill_slots(
    slots: dict[int, int], count: int, queues: dict[int, deque]
) -> list[PackingRun]:
    """Fill the slots of ``count`` sequences with actual lengths, consuming them from the queues."""
    runs = [PackingRun(count, Counter())] if count else []
    for size, n_slots in slots.items():
        for _ in range(n_slots):
            runs = [
                sub_run for run in runs for sub_run in _add_piece(run, queues[size])
            ]
    return [run for run in runs if run.lengths]


def _add_piece(run: PackingRun, queue: deque) -> list[PackingRun]:
    sub_runs, n_unfilled = [], run.count
    while n_unfilled and queue:
        length, n_available = queue[0]
        n_assigned = min(n_unfilled, n_available)
        sub_runs.append(PackingRun(n_assigned, run.lengths + Counter({length: 1})))
        n_unfilled -= n_assigned
        queue[0][1] -= n_assigned
        if n_assigned == n_available:
            queue.popleft()
    return [*sub_runs, PackingRun(n_unfilled, run.lengths)] if n_unfilled else sub_runs


def pack_best_fit(
    runs: list[PackingRun], histogram: dict[int, int], capacity: int
) -> list[PackingRun]:
    """Add items to the runs with best-fit decreasing, opening new sequences as needed."""
    runs_by_space = [[] for _ in range(capacity + 1)]
    for run in runs:
        runs_by_space[
            capacity - sum(length * n for length, n in run.lengths.items())
        ].append(run)
    runs_by_space[capacity].append(PackingRun(sum(histogram.values()), Counter()))
    for length, count in sorted(histogram.items(), reverse=True):
        space = length
        while count:
            while not runs_by_space[space]:
                space += 1
            # A sequence remains the best fit after receiving an item, so add as many as it holds.
            run, per_seq = runs_by_space[space][-1], min(space // length, count)
            n_seqs = min(run.count, count // per_seq)
            runs_by_space[space - per_seq * length].append(
                PackingRun(n_seqs, run.lengths + Counter({length: per_seq}))
            )
            count, run.count = count - n_seqs * per_seq, run.count - n_seqs
            if not run.count:
                runs_by_space[space].pop()
    return [run for bucket in runs_by_space[:capacity] for run in bucket]
