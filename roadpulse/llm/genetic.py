"""One island of a grouping genetic algorithm for bin packing (Falkenauer, Journal of Heuristics 1996).

Each gene is a whole bin. A packing is an array of each item's bin index, with bins numbered consecutively from 0.
"""

import math
from bisect import bisect_left, insort

import numpy as np

_MAX_INJECTED_BINS = 12
_MUTATED_BINS = 4
_DISPLACED = -1


class Island:
    """Evolves packings of ``lengths`` into bins of ``capacity``. Deterministic for a given ``seed``."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: list[int]):
        self._lengths, self._capacity = lengths, capacity
        self._random = np.random.default_rng(seed)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: a best-fit-decreasing baseline plus packings from perturbed item orders."""
        unassigned = np.full(len(self._lengths), _DISPLACED)
        perturbations = [
            self._random.normal(0, 0.1 * min(i, 1), len(unassigned))
            for i in range(population_size)
        ]
        orders = [
            np.argsort(-self._lengths * np.exp(noise), kind="stable")
            for noise in perturbations
        ]
        return [self._best_fit(unassigned.copy(), order) for order in orders]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Generate up to ``n_children`` offspring and return the ``population_size`` fittest packings, best first.

        Stops early if the best packing reaches the lower bound on the bin count.
        """
        ranked = sorted(
            ((self.cost(packing), packing) for packing in packings),
            key=lambda pair: pair[0],
        )[:population_size]
        lower_bound = self.fewest_bins()
        for _ in range(n_children):
            if ranked[0][0][0] <= lower_bound:
                break
            # Select the receiver by binary tournament and the donor uniformly at random.
            first_idx, second_idx, donor_idx = self._random.integers(
                len(ranked), size=3
            )
            child = self.crossover(
                ranked[min(first_idx, second_idx)][1], ranked[donor_idx][1]
            )
            if (cost := self.cost(child)) not in [
                existing_cost for existing_cost, _ in ranked
            ]:
                insort(ranked, (cost, child), key=lambda pair: pair[0])
                del ranked[population_size:]
        return [packing for _, packing in ranked]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Score a packing by bin count. Ties favour uneven loads, which make the emptiest bin easier to eliminate."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def fewest_bins(self) -> int:
        """Return a lower bound on the number of bins in any packing (Martello and Toth, 1990)."""
        sizes = np.arange(self._capacity + 1)
        counts = np.bincount(self._lengths, minlength=len(sizes))
        # Considering only items of at least k tokens, an item longer than capacity - k wastes the rest of its bin.
        adjustments = np.cumsum((counts[::-1] - counts) * sizes)[
            : (self._capacity + 1) // 2
        ]
        return math.ceil((counts @ sizes + adjustments.max()) / self._capacity)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins, remove the overlapping ``receiver`` bins, and repack the displaced items.

        The mutation step also removes a few underfilled bins.
        """
        loads = self._fills(donor)
        well_filled = np.flatnonzero(loads >= loads.mean())
        is_injected = np.isin(
            donor,
            self._random.choice(
                well_filled, self._random.integers(_MAX_INJECTED_BINS) + 1
            ),
        )
        free_space = self._capacity - self._fills(receiver)
        mutated_bins = np.argsort(free_space * self._random.random(len(free_space)))[
            -_MUTATED_BINS:
        ]
        is_removed = np.isin(receiver, np.append(receiver[is_injected], mutated_bins))
        child = np.where(
            is_injected,
            len(free_space) + donor,
            np.where(is_removed, _DISPLACED, receiver),
        )
        is_assigned = child != _DISPLACED
        child[is_assigned] = np.unique(child[is_assigned], return_inverse=True)[1]
        self._trade_up(child)
        return self._best_fit(child, self._displaced(child))

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap each displaced item with a shorter packed item where it fits, since short items are easier to repack."""
        free_space = np.append(self._capacity - self._fills(packing), 0)
        for item in self._displaced(packing):
            gains = self._lengths[item] - self._lengths
            gains[gains > free_space[packing]] = 0
            candidate = gains.argmax()
            if gains[candidate] > 0:
                free_space[packing[candidate]] -= gains[candidate]
                packing[item], packing[candidate] = packing[candidate], _DISPLACED

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        free_space = self._capacity - self._fills(packing)
        usable_bins = np.flatnonzero(
            free_space >= self._lengths[items].min(initial=self._capacity)
        )
        open_bins = sorted(zip(free_space[usable_bins].tolist(), usable_bins.tolist()))
        n_bins = len(free_space)
        for item, length in zip(items.tolist(), self._lengths[items].tolist()):
            position = bisect_left(open_bins, (length, 0))
            remaining, bin_idx = (
                open_bins.pop(position)
                if position < len(open_bins)
                else (self._capacity, n_bins)
            )
            packing[item], n_bins = bin_idx, max(n_bins, bin_idx + 1)
            if remaining > length:
                insort(open_bins, (remaining - length, bin_idx))
        return packing

    def _displaced(self, packing: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(packing == _DISPLACED)
        return items[np.argsort(-self._lengths[items], kind="stable")]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)
