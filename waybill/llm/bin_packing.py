"""Build a bin packing plan from a histogram of item lengths using linear grouping.

Follows the scheme of Fernandez de la Vega and Lueker (1981):

1. Split the large items, longest first, into equal-sized groups and round each item up to its
   group's maximum length, leaving few distinct sizes.
2. Solve a linear program for the number of bins that use each configuration of those sizes.
3. Replace the rounded items with the actual ones.
4. Pack the small items, and the few large ones left after rounding down the bin counts, into the
   actual remaining capacity using best fit.

Items are identified only by rank (longest first), and identical bins are run-length encoded, so
plan size and planning cost depend on the bin capacity rather than the number of items.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from waybill.llm.texts import lengths_to_offsets

_TOLERANCE = 1e-7


class PackingPlan(NamedTuple):
    """Placements sorted by ``first_rank``. Starting at that rank, equal-length items are packed
    contiguously from ``offset``, ``per_bin`` at a time, into consecutive bins from ``first_bin``.
    """

    first_rank: np.ndarray
    length: np.ndarray
    first_bin: np.ndarray
    per_bin: np.ndarray
    offset: np.ndarray

    def locate(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bin index and the offset within that bin for each item rank."""
        idx = np.searchsorted(self.first_rank, ranks, "right") - 1
        bin_delta, slot = np.divmod(ranks - self.first_rank[idx], self.per_bin[idx])
        return (
            self.first_bin[idx] + bin_delta,
            self.offset[idx] + slot * self.length[idx],
        )


def find_best_configuration(
    sizes: np.ndarray, values: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem for one bin and return the item count for each size.

    Few items fit in a bin, so the dynamic program adds one item per iteration.
    """
    candidates = np.flatnonzero(values > 0)
    residuals = np.arange(capacity + 1) - sizes[candidates, None]
    gains = np.where(residuals >= 0, values[candidates, None], -np.inf)
    dp_table = [np.zeros(capacity + 1)]
    for _ in range(capacity // sizes.min() - 1):
        dp_table.append((dp_table[-1].take(residuals) + gains).max(axis=0, initial=0))

    configuration = np.zeros(len(sizes), np.int64)
    free_space = capacity
    for best_values in reversed(dp_table):
        totals = best_values.take(residuals[:, free_space]) + gains[:, free_space]
        if totals.max() > 0:
            chosen = candidates[totals.argmax()]
            configuration[chosen] += 1
            free_space -= sizes[chosen]
    return configuration


def choose_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (rows of counts by size) and their fractional bin counts.

    Minimizes the total number of bins using revised simplex with column generation (Gilmore and
    Gomory, 1961), run to optimality. Demands are perturbed because equal ones cause stalling.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    usage = inverse @ (
        demands * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    )
    while True:
        dual_prices = inverse.sum(axis=0)
        entering = find_best_configuration(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            return basis, usage
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(usage[candidates] / direction[candidates])]
        step = usage[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        usage -= step * direction
        inverse -= np.outer(direction, pivot_row)
        basis[leaving], usage[leaving], inverse[leaving] = entering, step, pivot_row


class _Packer:
    """Packing state. ``_runs[space]`` lists ``(first_bin, count)`` runs with that free space."""

    def __init__(self, counts: np.ndarray) -> None:
        self.capacity = len(counts) - 1
        self.placements: list[tuple[int, int, int, int, int]] = []
        self._first_ranks = lengths_to_offsets(counts[::-1])
        self._runs: list[list[tuple[int, int]]] = [[] for _ in counts]
        self._n_bins = 0

    def length_at(self, rank: int) -> tuple[int, int]:
        """Return the item's length and the number of equal-length items from ``rank`` onward."""
        idx = int(np.searchsorted(self._first_ranks, rank, "right"))
        return self.capacity - idx + 1, int(self._first_ranks[idx]) - rank

    def fill_bins(self, slot_ranks: list[int], n_bins: int) -> None:
        """Open ``n_bins`` bins and fill each slot with consecutive items starting at its rank."""
        n_filled = 0
        while n_filled < n_bins:
            slots = [self.length_at(rank + n_filled) for rank in slot_ranks]
            run_length = min(n_bins - n_filled, *(n_equal for _, n_equal in slots))
            offset = 0
            for rank, (length, _) in zip(slot_ranks, slots):
                self.placements.append(
                    (rank + n_filled, length, self._n_bins, 1, offset)
                )
                offset += length
            self._open(self.capacity - offset, run_length)
            n_filled += run_length

    def best_fit(self, rank: int, end: int) -> None:
        """Place each item in ``[rank, end)`` into the fullest bin with enough free space."""
        while rank < end:
            length, n_equal = self.length_at(rank)
            n_items = min(n_equal, end - rank)
            feasible_spaces = range(length, self.capacity)
            space = next(
                (space for space in feasible_spaces if self._runs[space]), self.capacity
            )
            per_bin = min(space // length, n_items)
            if space == self.capacity:
                self._open(space, n_items // per_bin)
            first_bin, n_available = self._runs[space].pop()
            n_used = min(n_available, n_items // per_bin)
            if n_used < n_available:
                self._runs[space].append((first_bin + n_used, n_available - n_used))
            self._runs[space - per_bin * length].append((first_bin, n_used))
            self.placements.append(
                (rank, length, first_bin, per_bin, self.capacity - space)
            )
            rank += n_used * per_bin

    def _open(self, free_space: int, n_bins: int) -> None:
        self._runs[free_space].append((self._n_bins, n_bins))
        self._n_bins += n_bins


def plan_packing(
    counts: np.ndarray, large_fraction: float, n_groups: int
) -> PackingPlan:
    """Pack ``counts[length]`` items of each positive length into bins of size ``len(counts) - 1``.

    Items longer than ``large_fraction`` of the capacity are large and are split into ``n_groups``
    groups. Items that fill a whole bin need no rounding and are excluded from grouping.
    """
    packer = _Packer(counts)
    n_full = int(counts[-1])
    n_items = int(counts[1:].sum())
    n_large = int(counts[int(packer.capacity * large_fraction) + 1 : -1].sum())
    packer.fill_bins([0], n_full)

    bounds = sorted(
        {n_full + n_large * group // n_groups for group in range(n_groups + 1)}
    )
    cursors = np.array(bounds[:-1], np.int64)
    ends = np.array(bounds[1:], np.int64)
    if n_large:
        sizes = np.array([packer.length_at(rank)[0] for rank in bounds[:-1]])
        for slots, usage in zip(
            *choose_configurations(sizes, ends - cursors, packer.capacity)
        ):
            slot_groups = np.repeat(np.arange(len(sizes)), slots)
            n_bins = max(
                0,
                min(int(usage), *((ends - cursors)[slot_groups] // slots[slot_groups])),
            )
            slot_ranks = []
            for group in slot_groups:
                slot_ranks.append(int(cursors[group]))
                cursors[group] += n_bins
            packer.fill_bins(slot_ranks, n_bins)

    for rank, end in [
        *zip(cursors.tolist(), ends.tolist()),
        (n_full + n_large, n_items),
    ]:
        packer.best_fit(rank, end)
    placements = np.array(sorted(packer.placements), np.int64).reshape(
        -1, len(PackingPlan._fields)
    )
    return PackingPlan(*placements.T.copy())
