"""Configuration LP solver for bin packing with a small number of distinct item sizes.

A configuration is a multiset of sizes that fits in one bin. The linear program chooses a bin count
for each configuration to pack all items in the fewest bins. It is solved by the revised simplex
method, using column generation with knapsack pricing (Gilmore and Gomory, "A linear programming
approach to the cutting-stock problem", 1961). Runtime is independent of the number of items.
"""

import numpy as np

# Stop once the objective is within this relative gap, or half a bin, of the lower bound.
_OPTIMALITY_GAP = 5e-4
# Every basis is a feasible packing, so stopping early only means using more bins.
_MAX_PRICING_ROUNDS = 200
_EPSILON = 1e-7
_NO_ITEM = -1


def solve_bin_configurations(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Return (configuration, bin count) pairs; each configuration lists indices into ``sizes``.

    Bin counts are rounded down, leaving at most one bin of items per size for the caller to pack.
    """
    # Equal counts make the LP degenerate, so perturb the demand to keep pivots from stalling.
    demand = counts + np.random.default_rng(0).uniform(1e-5, 2e-5, len(counts))
    simplex = _Simplex(capacity // sizes, demand)
    lower_bound = (demand * sizes).sum() / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        candidates = _solve_pricing_knapsack(sizes, simplex.prices, capacity)
        lower_bound = max(
            lower_bound, simplex.bins.sum() / max(simplex.worth(candidates).max(), 1)
        )
        if simplex.bins.sum() - lower_bound <= max(_OPTIMALITY_GAP * lower_bound, 0.5):
            break
        simplex.improve(candidates)
    bin_counts = np.floor(simplex.bins + 1e-3).astype(np.int64).tolist()
    return [
        (items, num_bins)
        for items, num_bins in zip(simplex.basis, bin_counts)
        if num_bins > 0
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return one row per size with the items of the highest-value configuration containing it."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, _NO_ITEM)
    max_remaining = capacity - sizes.min()
    for item in np.argsort(sizes):
        size = sizes[item]
        if prices[item] > best_value[size] + _EPSILON:
            for start in range(size, max_remaining + 1, size):
                end = min(start + size, max_remaining + 1)
                value_with_item = best_value[start - size : end - size] + prices[item]
                last_item[start:end][value_with_item > best_value[start:end]] = item
                best_value[start:end] = np.maximum(
                    best_value[start:end], value_with_item
                )

    items = [np.arange(len(sizes))]
    remaining = capacity - sizes
    while ((next_items := last_item[remaining]) != _NO_ITEM).any():
        items.append(next_items)
        remaining = np.where(next_items == _NO_ITEM, 0, remaining - sizes[next_items])
    return np.stack(items, axis=1)


class _Simplex:
    """Revised simplex state: a basis of one configuration per size, bin counts and dual prices.

    Each configuration in the initial basis contains items of a single size.
    """

    def __init__(self, items_per_bin: np.ndarray, demand: np.ndarray):
        self.basis = [[item] * count for item, count in enumerate(items_per_bin)]
        self.bins = demand / items_per_bin
        self.prices = 1 / items_per_bin
        self._inverse = np.diag(self.prices)

    def worth(self, candidates: np.ndarray) -> np.ndarray:
        return np.where(candidates == _NO_ITEM, 0, self.prices[candidates]).sum(axis=1)

    def improve(self, candidates: np.ndarray) -> None:
        """Pivot candidate columns into the basis while any has a negative reduced cost."""
        for _ in range(len(candidates)):
            gains = self.worth(candidates) - 1
            if gains.max() < _EPSILON:
                return
            entering = candidates[gains.argmax()]
            self._pivot(entering[entering != _NO_ITEM].tolist(), gains.max())

    def _pivot(self, items: list[int], gain: float) -> None:
        direction = self._inverse[:, items].sum(axis=1)
        eligible_rows = np.flatnonzero(direction > _EPSILON)
        leaving = eligible_rows[
            (self.bins[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        pivot_row = self._inverse[leaving] / direction[leaving]
        step = self.bins[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        self._inverse[nonzero_rows] -= direction[nonzero_rows, None] * pivot_row
        self.bins -= direction * step
        self.prices -= gain * pivot_row
        self._inverse[leaving], self.bins[leaving], self.basis[leaving] = (
            pivot_row,
            step,
            items,
        )
