"""Best-fit decreasing bin packing, computed from a histogram of item lengths.

Items of equal length are interchangeable, as are bins with equal free space. Placing items in runs
produces the same packing as placing them one by one, with time and space complexity that depend
only on the capacity: only a few runs per length open bins or split a bin range, and adding a run to
a bin at least halves its free space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """Bin assignment for the items of one length with ranks in ``[first_rank, end_rank)``.

    Consecutive bins starting at ``first_bin`` receive ``per_bin`` items each. ``filled`` is the
    space already used in each of those bins.
    """

    length: int
    first_rank: int
    end_rank: int
    per_bin: int
    first_bin: int
    filled: int


class OpenBins:
    """Ranges of open bins, indexed by free space with a segment tree.

    Each leaf represents one amount of free space and stores it if any bin has exactly that much.
    Each internal node stores the maximum of its subtree.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._bins[free_space].append(bins)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit bin range for ``length`` as ``(free_space, bins)``, or return None."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        bins = self._bins[free_space].pop()
        self._refresh(free_space)
        return free_space, bins

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Pack ``counts[length]`` items of each length into bins numbered from 0."""
    open_bins = OpenBins(capacity)
    runs = []
    n_bins = 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while remaining := counts[length] - rank:
            free_space, bins = open_bins.take_tightest(length) or (capacity, None)
            # The best-fit bin stays the best fit as it fills, so add items until no more fit.
            per_bin = min(free_space // length, remaining)
            if bins is None:
                bins = range(n_bins, n_bins + remaining // per_bin)
                n_bins = bins.stop
            used = bins[: remaining // per_bin]
            end = rank + len(used) * per_bin
            runs.append(
                PlacementRun(
                    length, rank, end, per_bin, used.start, capacity - free_space
                )
            )
            open_bins.add(free_space, bins[len(used) :])
            open_bins.add(free_space - per_bin * length, used)
            rank = end
    return runs
