"""Grouping genetic algorithm for bin packing (Falkenauer, 1996), for a single island.

A *packing* is an array that maps each item to a bin. Genes are whole bins rather than individual
item assignments, because well-filled bins are what offspring should inherit.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_INJECTED_BINS = 6
_DISSOLVED_BINS = 3

# Initial packings sort items by decreasing length, with this much relative noise on the lengths.
_ORDER_NOISE = 0.05


@dataclass(frozen=True)
class Island:
    """One island, defined by item ``lengths``, bin ``capacity`` and its own random generator."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def populate(self, population_size: int) -> list[np.ndarray]:
        """Create best-fit packings. One is plain best-fit decreasing, so the result is never worse."""
        empty_packing = np.full(len(self.lengths), _UNASSIGNED, np.int32)
        noise = self.random.normal(
            1, _ORDER_NOISE, (population_size, len(self.lengths))
        )
        noise[0] = 1
        return [
            self._best_fit(empty_packing, order)
            for order in np.argsort(-self.lengths * noise)
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, max_offspring: int
    ) -> list[np.ndarray]:
        """Breed up to ``max_offspring`` packings and return the top ``population_size``, best first.

        Stops early once a packing reaches the lower bound on bin count given by total item length.
        """
        min_bins = -(-int(self.lengths.sum()) // self.capacity)
        ranked = sorted(
            ((self._cost(packing), packing) for packing in population), key=_pair_key
        )
        for _ in range(max_offspring):
            if ranked[0][0][0] <= min_bins:
                break
            # Choose each parent by binary tournament selection.
            recipient_idx, donor_idx = self.random.integers(
                len(ranked), size=(2, 2)
            ).min(axis=1)
            child = self.cross(ranked[recipient_idx][1], ranked[donor_idx][1])
            insort(ranked, (self._cost(child), child), key=_pair_key)
            del ranked[population_size:]
        return [packing for _, packing in ranked[:population_size]]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some of the donor's well-filled bins into the recipient.

        Recipient bins containing any injected item are removed, as are a few of its emptiest bins
        as a mutation. Unassigned items first replace shorter items where that fills a bin better,
        and the remaining items are reinserted by best fit.
        """
        donor_loads = self._fills(donor)
        well_filled_bins = np.flatnonzero(donor_loads >= np.median(donor_loads))
        is_injected = np.isin(
            donor, self.random.choice(well_filled_bins, _INJECTED_BINS)
        )
        free_space = self.capacity - self._fills(recipient)
        emptiest_bins = np.argsort(-free_space * self.random.random(len(free_space)))[
            :_DISSOLVED_BINS
        ]

        child = np.where(
            np.isin(recipient, np.append(recipient[is_injected], emptiest_bins)),
            _UNASSIGNED,
            recipient,
        )
        child[is_injected] = donor[is_injected] + len(free_space)
        is_assigned = child != _UNASSIGNED
        child[is_assigned] = np.unique(child[is_assigned], return_inverse=True)[1]
        self._oust_shorter(child)
        return self._best_fit(child, self._unplaced(child))

    def _oust_shorter(self, packing: np.ndarray) -> None:
        # Unassigned items (bin -1) index the trailing zero, so they are never chosen for a swap.
        free_space = np.append(self.capacity - self._fills(packing), 0)
        for item in self._unplaced(packing).tolist():
            while True:
                gains = self.lengths[item] - self.lengths
                gains[gains > free_space[packing]] = 0
                if gains[evicted := gains.argmax()] <= 0:
                    break
                free_space[packing[evicted]] -= gains[evicted]
                packing[item], packing[evicted] = packing[evicted], _UNASSIGNED
                item = evicted

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin it fits in, opening a new bin if needed."""
        free_space = (self.capacity - self._fills(packing)).tolist()
        open_bins = sorted(
            (space, bin_id) for bin_id, space in enumerate(free_space) if space
        )
        num_bins, assignments = len(free_space), []
        for length in self.lengths[items].tolist():
            idx = bisect_left(open_bins, (length, 0))
            space, bin_id = (
                open_bins.pop(idx)
                if idx < len(open_bins)
                else (self.capacity, num_bins)
            )
            num_bins += bin_id == num_bins
            if space > length:
                insort(open_bins, (space - length, bin_id))
            assignments.append(bin_id)
        packing = packing.copy()
        packing[items] = assignments
        return packing

    def _cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key preferring fewer bins, then fuller ones, which helps empty the last bin."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNASSIGNED, self.lengths)[1:].astype(np.int64)

    def _unplaced(self, packing: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(packing == _UNASSIGNED)
        return items[np.argsort(-self.lengths[items], kind="stable")]


def _pair_key(pair: tuple) -> tuple:
    return pair[0]
