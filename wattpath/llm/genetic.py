"""One island of the grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each gene is a whole bin. An island operates only on the item sizes of one bounded cohort.
"""

from bisect import bisect_left, insort

import numpy as np

UNPLACED = -1

_INJECTED_BINS = 4
_DISSOLVED_BINS = 3
_INITIAL_POPULATION_NOISE = 0.1


class Island:
    """Evolves packings: arrays that map each item to a bin id, numbered consecutively from 0."""

    def __init__(
        self, sizes: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self.sizes = sizes
        self.capacity = capacity
        self.random = rng

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a cost favouring fewer bins, then fuller bins, which help to empty another."""
        loads = self._loads(packing)
        return len(loads), -float(loads @ loads)

    def founders(self, n_packings: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing, with increasingly noisy ordering."""
        empty = np.full(len(self.sizes), UNPLACED)
        return [
            self._best_fit(empty, noise=n * _INITIAL_POPULATION_NOISE)
            for n in range(n_packings)
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Generate one child at a time and return the ``size`` best packings, lowest cost first."""
        # Deduplicate packings by cost to maintain population diversity.
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_children):
            ranked = sorted(by_cost)[:size]
            recipient_rank, donor_rank = self.random.integers(
                len(ranked), size=(2, 2)
            ).min(axis=1)
            child = self.mutate(
                self.cross(by_cost[ranked[recipient_rank]], by_cost[ranked[donor_rank]])
            )
            by_cost = {cost: by_cost[cost] for cost in ranked} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins and drop recipient bins that overlap them.

        The remaining items from the dropped bins are reinserted by best fit.
        """
        loads = self._loads(donor)
        multi_item_bins = np.flatnonzero(np.bincount(donor) > 1)
        fuller_half = multi_item_bins[
            np.argsort(loads[multi_item_bins], kind="stable")[
                len(multi_item_bins) // 2 :
            ]
        ]
        injected = np.isin(donor, self.random.permutation(fuller_half)[:_INJECTED_BINS])
        child = np.where(np.isin(recipient, recipient[injected]), UNPLACED, recipient)
        child[injected] = donor[injected] + recipient.max() + 1
        return self._best_fit(child, noise=0)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove the least-loaded bin and a few random non-full bins, then reinsert their items."""
        loads = self._loads(packing)
        open_bins = self.random.permutation(np.flatnonzero(loads < self.capacity))
        removed = np.isin(packing, [loads.argmin(), *open_bins[:_DISSOLVED_BINS]])
        return self._best_fit(
            np.where(removed, UNPLACED, packing), self.random.random()
        )

    def _best_fit(self, partial: np.ndarray, noise: float) -> np.ndarray:
        """Assign each unplaced item to the tightest-fitting bin, roughly by descending size."""
        placed = partial != UNPLACED
        packing = partial.astype(np.int32)
        packing[placed] = (np.cumsum(np.bincount(partial[placed]) > 0) - 1)[
            partial[placed]
        ]
        residuals = self.capacity - np.bincount(
            packing[placed], self.sizes[placed]
        ).astype(int)
        open_bins = np.flatnonzero(residuals)
        bins_by_residual = sorted(
            zip(residuals[open_bins].tolist(), open_bins.tolist())
        )
        n_bins = len(residuals)

        items = np.flatnonzero(~placed)
        noisy_sizes = self.sizes[items] * self.random.lognormal(0, noise, len(items))
        items = items[np.argsort(-noisy_sizes, kind="stable")]
        assigned_bins = []
        for size in self.sizes[items].tolist():
            if (index := bisect_left(bins_by_residual, (size,))) < len(
                bins_by_residual
            ):
                residual, bin_id = bins_by_residual.pop(index)
            else:
                residual = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            if residual > size:
                insort(bins_by_residual, (residual - size, bin_id))
            assigned_bins.append(bin_id)
        packing[items] = assigned_bins
        return packing

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.sizes)
