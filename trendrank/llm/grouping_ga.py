"""A single island of an island-model grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing maps each item to a bin id. Genes are whole bins: crossover injects well-filled bins from one packing into
another, removes the bins that previously held their items, and reinserts the displaced items using best fit.
"""

import bisect
from dataclasses import dataclass

import numpy as np

UNASSIGNED = -1
MAX_INJECTED_BINS = 8
MAX_MUTATED_BINS = 24
MUTATION_RATE = 0.5


@dataclass(frozen=True)
class Island:
    """A genetic search that packs items into bins of size ``capacity``. ``lengths`` must be sorted descending."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self) -> list[np.ndarray]:
        """Return the initial population: a best-fit decreasing packing and a tightly filled packing.

        Seeding with best-fit decreasing guarantees that the final result is no worse than that baseline.
        """
        empty_packing = np.full(len(self.lengths), UNASSIGNED)
        return [self.best_fit(empty_packing), self.fill_tightly(empty_packing)]

    def evolve(
        self, population: list[np.ndarray], size: int, children: int
    ) -> list[np.ndarray]:
        """Generate up to ``children`` offspring and return the ``size`` fittest packings, best first.

        Stops early if a packing reaches the lower bound.
        """
        packings_by_cost = {self.cost(packing): packing for packing in population}
        min_bins = self.lower_bound()
        for _ in range(children):
            costs = sorted(packings_by_cost)[:size]
            if costs[0][0] <= min_bins:
                break
            # Choose the receiver by binary tournament selection.
            receiver_idx = self.random.integers(len(costs), size=2).min()
            donor_idx = self.random.integers(len(costs))
            child = self.crossover(
                packings_by_cost[costs[receiver_idx]],
                packings_by_cost[costs[donor_idx]],
            )
            if receiver_idx == donor_idx or self.random.random() < MUTATION_RATE:
                child = self.mutate(child)
            packings_by_cost = {cost: packings_by_cost[cost] for cost in costs} | {
                self.cost(child): child
            }
        return [packings_by_cost[cost] for cost in sorted(packings_by_cost)[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that prefers fewer bins, then uneven loads, as a nearly empty bin is easier to eliminate."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - UNASSIGNED, self.lengths, minlength=1)[1:].astype(
            np.int64
        )

    def lower_bound(self) -> int:
        """Return the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
        sizes = np.arange(self.capacity + 1)
        counts = np.bincount(self.lengths, minlength=len(sizes))
        is_large = 2 * sizes > self.capacity
        # Small items of size >= k need either a large item's bin with free space >= k or a new bin.
        overflow = np.cumsum(
            (sizes * (counts * ~is_large - (counts * is_large)[::-1]))[::-1]
        ).max()
        return int(counts[is_large].sum() + -(-max(overflow, 0) // self.capacity))

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting well-filled ``donor`` bins with items that are in emptier ``receiver`` bins."""
        donor_loads = self.fills(donor)
        is_better = (donor_loads[donor] > self.fills(receiver)[receiver]) & (
            donor_loads[donor] >= donor_loads.mean()
        )
        injected_bins = self._some(np.unique(donor[is_better]), MAX_INJECTED_BINS)
        is_injected = np.isin(donor, injected_bins)
        child = np.where(np.isin(receiver, receiver[is_injected]), UNASSIGNED, receiver)
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return self.best_fit(_renumber_bins(child))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a sample of the emptiest bins plus some random bins, and repack their items into new bins."""
        loads = self.fills(packing)
        emptiest_bins = self._some(
            np.argsort(loads, kind="stable")[: 2 * MAX_MUTATED_BINS],
            2 * MAX_MUTATED_BINS,
        )
        removed_bins = np.append(emptiest_bins, self._some(packing, MAX_MUTATED_BINS))
        return self.fill_tightly(
            _renumber_bins(
                np.where(np.isin(packing, removed_bins), UNASSIGNED, packing)
            )
        )

    def best_fit(self, partial_packing: np.ndarray) -> np.ndarray:
        """Assign each unassigned item, longest first, to the bin where it leaves the least free space."""
        packing = partial_packing.copy()
        items = np.flatnonzero(partial_packing == UNASSIGNED)
        free_space_by_bin = self.capacity - self.fills(partial_packing)
        min_length = self.lengths[items].min(initial=self.capacity)
        n_bins = len(free_space_by_bin)
        open_bin_ids = np.flatnonzero(free_space_by_bin >= min_length)
        open_bins = sorted(
            zip(free_space_by_bin[open_bin_ids].tolist(), open_bin_ids.tolist())
        )
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            idx = bisect.bisect_left(open_bins, (length, 0))
            free_space, bin_id = (
                open_bins.pop(idx) if idx < len(open_bins) else (self.capacity, n_bins)
            )
            packing[item], n_bins = bin_id, max(n_bins, bin_id + 1)
            if free_space - length >= min_length:
                bisect.insort(open_bins, (free_space - length, bin_id))
        return packing

    def fill_tightly(self, partial_packing: np.ndarray) -> np.ndarray:
        """Pack unassigned items into new bins, starting each with the longest item left and preferring exact fits."""
        packing = partial_packing.copy()
        items = self.random.permutation(np.flatnonzero(partial_packing == UNASSIGNED))
        items_by_length: dict[int, list[int]] = {}
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            items_by_length.setdefault(length, []).append(item)
        sizes = sorted(items_by_length)
        bin_id = partial_packing.max(initial=UNASSIGNED)
        free_space = -1
        while sizes:
            if free_space < sizes[0]:
                bin_id = bin_id + 1
                free_space = self.capacity
                selected_lengths = [sizes[-1]]
            else:
                selected_lengths = _find_exact_fit_lengths(
                    free_space, sizes, items_by_length
                ) or [sizes[bisect.bisect_right(sizes, free_space) - 1]]
            for length in selected_lengths:
                packing[items_by_length[length].pop()] = bin_id
                free_space -= length
                if not items_by_length[length]:
                    del (
                        items_by_length[length],
                        sizes[bisect.bisect_left(sizes, length)],
                    )
        return packing

    def _some(self, values: np.ndarray, max_samples: int) -> np.ndarray:
        return self.random.choice(
            values,
            min(self.random.integers(1, max_samples + 1), len(values)),
            replace=False,
        )


def _find_exact_fit_lengths(
    free_space: int, sizes: list[int], items_by_length: dict[int, list[int]]
) -> list[int]:
    """Return one or two available item lengths that sum to ``free_space``, or an empty list if there are none.

    Prefers a single item, then the pair closest in length, which saves short items for small gaps.
    """
    if free_space in items_by_length:
        return [free_space]
    for idx in range(
        bisect.bisect_right(sizes, free_space // 2) - 1,
        bisect.bisect_left(sizes, free_space - sizes[-1]) - 1,
        -1,
    ):
        complement = free_space - sizes[idx]
        if complement in items_by_length and (
            complement != sizes[idx] or len(items_by_length[complement]) > 1
        ):
            return [complement, sizes[idx]]
    return []


def _renumber_bins(partial_packing: np.ndarray) -> np.ndarray:
    """Return the packing with consecutive bin ids starting at 0."""
    is_used = np.bincount(partial_packing - UNASSIGNED) > 0
    is_used[0] = False
    return np.cumsum(is_used)[partial_packing - UNASSIGNED] + UNASSIGNED
