"""A grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

Genes represent bins rather than items. Crossover copies whole bins from one parent, drops the other
parent's bins that contain the same items, and reinserts the displaced items using best-fit. A
packing is an array of each item's bin index, with bins numbered consecutively from 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_WELL_FILLED_RATIO = 0.995
_CROSSOVER_BINS = 6
_MUTATION_BINS = 6
_FILL_CANDIDATES = 48


@dataclass
class GeneticOperators:
    """Genetic operators for packing items of the given `sizes` into bins of a fixed `capacity`."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population.

        One packing is plain best-fit decreasing; the rest are seeded with random full bins.
        """
        empty = np.full(len(self.sizes), _UNASSIGNED)
        seeds = [
            empty,
            *(self._with_full_bins(empty) for _ in range(population_size - 1)),
        ]
        return [self.best_fit(seed) for seed in seeds]

    def evolve(self, population: list[np.ndarray], children: int) -> list[np.ndarray]:
        """Run steady-state evolution and return the population sorted best first.

        Generates up to `children` offspring, each of which may replace the worst packing.
        """
        min_bins = -(-int(self.sizes.sum()) // self.capacity)
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population),
            key=lambda pair: pair[0],
        )
        for _ in range(children):
            if ranked[0][0][0] == min_bins:
                break
            host = self.random.integers(len(ranked), size=2).min()
            donor = (host + self.random.integers(1, max(len(ranked), 2))) % len(ranked)
            child = self.mutate(self.crossover(ranked[host][1], ranked[donor][1]))
            cost = self.cost(child)
            if all(cost != existing_cost for existing_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda pair: pair[0])
                ranked.pop()
        return [packing for _, packing in ranked]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared loads; lower is better.

        Uneven loads break ties because they are closer to emptying a bin.
        """
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled `donor` bins into `host`, favoring items from its emptiest bins."""
        slack = self.capacity - self._loads(host)
        scores = np.bincount(donor, slack[host] * self.sizes)
        scores *= (
            self._loads(donor) >= _WELL_FILLED_RATIO * self.capacity
        ) * self._luck(scores)
        is_selected = _top_k_mask(scores, _CROSSOVER_BINS)
        is_injected = is_selected[donor]
        has_duplicates = np.bincount(host, is_injected) > 0
        child = np.where(has_duplicates[host], _UNASSIGNED, host)
        return self.best_fit(np.where(is_injected, len(slack) + donor, child))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Repack some of the emptiest bins, plus the same number of randomly chosen bins."""
        slack = self.capacity - self._loads(packing)
        repack_mask = _top_k_mask(slack * self._luck(slack), _MUTATION_BINS)
        repack_mask[self.random.integers(len(slack), size=_MUTATION_BINS)] = True
        return self.best_fit(
            self._with_full_bins(np.where(repack_mask[packing], _UNASSIGNED, packing))
        )

    def best_fit(self, partial_packing: np.ndarray) -> np.ndarray:
        """Place each unassigned item, largest first, in the fullest bin that can hold it."""
        packing = partial_packing.copy()
        loads = self._loads(partial_packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bins_by_slack = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        n_bins = len(loads)
        items = self._unplaced_by_size(partial_packing)[::-1]
        assignments = []
        for size in self.sizes[items].tolist():
            i = bisect_left(bins_by_slack, (size,))
            slack, bin_id = (
                bins_by_slack.pop(i)
                if i < len(bins_by_slack)
                else (self.capacity, n_bins)
            )
            n_bins += bin_id == n_bins
            assignments.append(bin_id)
            if slack > size:
                insort(bins_by_slack, (slack - size, bin_id))
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _with_full_bins(self, partial_packing: np.ndarray) -> np.ndarray:
        """Open a bin per unassigned item, largest first, if random other items fill it exactly."""
        packing = partial_packing.copy()
        bin_id = partial_packing.max() + 1
        items = self._unplaced_by_size(partial_packing).tolist()
        sizes = self.sizes[items].tolist()
        for jitter in self.random.random(len(items)).tolist():
            if not items:
                break
            item = items.pop()
            slack = self.capacity - sizes.pop()
            if fill_indices := _find_exact_fill(sizes, slack, jitter):
                packing[item] = bin_id
                for i in sorted(fill_indices, reverse=True):
                    packing[items.pop(i)] = bin_id
                    del sizes[i]
                bin_id += 1
        return packing

    def _unplaced_by_size(self, partial_packing: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(partial_packing == _UNASSIGNED)
        return items[np.argsort(self.sizes[items], kind="stable")]

    def _loads(self, partial_packing: np.ndarray) -> np.ndarray:
        return np.bincount(partial_packing - _UNASSIGNED, self.sizes)[1:].astype(
            np.int64
        )

    def _luck(self, values: np.ndarray) -> np.ndarray:
        return self.random.random(len(values))


def _top_k_mask(values: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask of the `k` largest positive values."""
    k = min(k, len(values))
    return (values >= np.partition(values, -k)[-k]) & (values > 0)


def _find_exact_fill(sorted_sizes: list[int], target: int, jitter: float) -> list[int]:
    """Return the indices of sizes that sum to `target`, or an empty list if none are found.

    Solves subset sum over a strided sample of the sizes that fit.
    """
    n_candidates = bisect_left(sorted_sizes, target + 1)
    if n_candidates and sorted_sizes[n_candidates - 1] == target:
        return [n_candidates - 1]
    stride = max(n_candidates // _FILL_CANDIDATES, 1)
    reachable, history = 1, []
    for i in range(n_candidates - 1 - int(jitter * stride), -1, -stride):
        history.append((i, reachable))
        reachable = (reachable | reachable << sorted_sizes[i]) & ((2 << target) - 1)
        if reachable >> target:
            break
    else:
        return []
    indices = []
    for i, prev_reachable in reversed(history):
        if not prev_reachable >> target & 1:
            indices.append(i)
            target -= sorted_sizes[i]
    return indices
