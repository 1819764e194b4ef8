"""Grouping genetic algorithm operators for bin packing (Falkenauer, J. Heuristics 1996), run on a single island.

A packing maps each item to its bin index. The genes are the bins, not the items.
"""

from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1


class Island:
    """Evolves a population of packings for items with the given lengths."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng
        self._fewest_bins = max(
            -(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum())
        )

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, since uneven fills are closer to freeing a bin."""
        fill_ratios = self._fills(packing) / self._capacity
        return len(fill_ratios) - float(np.mean(fill_ratios * fill_ratios))

    def best_fit(self, packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Drop empty bins and assign unplaced items by best-fit decreasing, with `noise` perturbing the item order."""
        items = np.flatnonzero(packing == _UNPLACED)
        fills = self._fills(packing)
        items = items[
            np.argsort(
                -self._lengths[items] * self._random.normal(1, noise, len(items)),
                kind="stable",
            )
        ]
        packing = np.append(np.cumsum(fills > 0) - 1, _UNPLACED)[packing]
        fills = fills[fills > 0]
        usable_bins = np.flatnonzero(
            fills + self._lengths[items].min(initial=self._capacity) <= self._capacity
        )
        open_bins = sorted(
            zip((self._capacity - fills[usable_bins]).tolist(), usable_bins.tolist())
        )
        num_bins = len(fills)
        for item, length in zip(items.tolist(), self._lengths[items].tolist()):
            index = bisect_left(open_bins, (length, 0))
            free_space, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self._capacity, num_bins)
            )
            packing[item], num_bins = bin_id, max(num_bins, bin_id + 1)
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        return packing

    def founder(self, noise: float) -> np.ndarray:
        """Create an initial packing. With zero noise, this is plain best-fit decreasing."""
        return self.best_fit(np.full(len(self._lengths), _UNPLACED), noise)

    def _in_slack_bins(self, packing: np.ndarray, num_bins: int) -> np.ndarray:
        """Return a mask of the items in `num_bins` randomly sampled bins, weighted toward emptier bins."""
        slack = self._capacity + 1 - self._fills(packing)
        sampling_keys = self._random.exponential(size=len(slack)) / slack
        return (sampling_keys <= np.sort(sampling_keys)[:num_bins][-1])[packing]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting the fullest donor bins that contain items from underfilled receiver bins.

        Receiver bins that overlap the injected bins are removed, and their other items are reinserted by best fit.
        """
        candidate_bins = np.unique(donor[self._in_slack_bins(receiver, 4)])
        fullest_bins = candidate_bins[
            np.argsort(-self._fills(donor)[candidate_bins], kind="stable")[
                : self._random.integers(1, 4)
            ]
        ]
        is_injected = np.isin(donor, fullest_bins)
        child = np.where(np.isin(receiver, receiver[is_injected]), _UNPLACED, receiver)
        return self.best_fit(np.where(is_injected, donor + receiver.max() + 1, child))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a sample of underfilled bins and reinsert their items by best fit in a perturbed order."""
        is_removed = self._in_slack_bins(packing, self._random.integers(2, 12))
        return self.best_fit(np.where(is_removed, _UNPLACED, packing), noise=0.2)

    def evolve(
        self, packings: list[np.ndarray], size: int, generations: int
    ) -> list[tuple[float, np.ndarray]]:
        """Evolve and return the top `size` (cost, packing) pairs, best first. Stop early at a provable optimum."""
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(generations):
            parents = [population[cost] for cost in sorted(population)[:size]]
            if parents[0].max() < self._fewest_bins:
                break
            first_index, second_index, donor_index = self._random.integers(
                len(parents), size=3
            )
            child = self.crossover(
                parents[min(first_index, second_index)], parents[donor_index]
            )
            population |= {
                self.cost(packing): packing for packing in (child, self.mutate(child))
            }
            population = {cost: population[cost] for cost in sorted(population)[:size]}
        return [(cost, population[cost]) for cost in sorted(population)[:size]]
