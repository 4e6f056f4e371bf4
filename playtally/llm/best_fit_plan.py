"""Bin packing of item sizes by dominance reduction and best fit, on counts per size.

Only how many items have each size matters, so the plan works on at most ``capacity`` counts,
however many items there are, and describes whole ranges of bins at once.

Reduction: a set of items that fills a bin dominates when any other set holding one of its
items could be exchanged for it without needing more bins. Such a bin belongs to some optimal
packing and is fixed. An item dominates alone if nothing fits beside it, and together with the
largest item that fits if that item fills the bin exactly, or is at least as large as any two
items that would fit instead (and three never fit).

The remaining items go, largest first, into the fullest bin that has room.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass, field

import numpy as np


@dataclass
class PackingPlan:
    """Rows ``(size, first_rank, first_bin, per_bin, offset)``, sorted by size and rank.

    The items of one size are numbered from 0. Item ``rank`` belongs to the last row of its size
    whose ``first_rank`` is not above it; from there, ``per_bin`` items fill each next bin.
    """

    capacity: int
    bins: int = 0
    fixed_bins: int = 0
    rows: list[tuple[int, int, int, int, int]] = field(default_factory=list)

    def locate(self, sizes: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bin and offset of items given by size and rank."""
        table = np.array(self.rows, np.int64).reshape(-1, 5)
        low, high = np.searchsorted(table[:, 0], sizes), np.searchsorted(table[:, 0], sizes, side="right")
        while (open_ := high - low > 1).any():
            middle = (low + high) // 2
            right = open_ & (table[np.minimum(middle, len(table) - 1), 1] <= ranks)
            low, high = np.where(right, middle, low), np.where(open_ & ~right, middle, high)
        _, first_rank, first_bin, per_bin, offset = table[low].T
        index = ranks - first_rank
        return first_bin + index // per_bin, offset + index % per_bin * sizes


def _dominant_partner(left: np.ndarray, present: list[int], size: int, capacity: int) -> int | None:
    """The size that dominates beside an item of ``size``; 0 for none at all; None if undecided."""
    room = capacity - size
    left[size] -= 1
    try:
        fitting = [s for s in present[: bisect_left(present, room + 1)] if left[s]]
        if not fitting:
            return 0
        best = fitting[-1]
        if best == room:
            return best
        smallest = [s for s in fitting[:3] for _ in range(min(3, int(left[s])))][:3]
        if len(smallest) < 2 or sum(smallest[:2]) > room:
            return best
        if len(smallest) == 3 and sum(smallest) <= room:
            return None
        low, high, pair = 0, len(fitting) - 1, 0
        while low <= high:
            total = fitting[low] + fitting[high]
            if total > room or (low == high and left[fitting[low]] < 2):
                high -= 1
            else:
                pair = max(pair, total)
                low += 1
        return best if best >= pair else None
    finally:
        left[size] += 1


def plan_packing(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Pack ``counts[size]`` items of each ``size`` (1 to ``capacity``) into bins."""
    plan = PackingPlan(capacity)
    left, used = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    for size, count in counts.items():
        left[size] = count
    present = sorted(int(s) for s in np.flatnonzero(left))

    def place(size: int, items: int, first_bin: int, per_bin: int, offset: int) -> None:
        plan.rows.append((size, int(used[size]), first_bin, per_bin, offset))
        used[size] += items
        left[size] -= items

    for size in reversed(present):
        while left[size]:
            partner = _dominant_partner(left, present, size, capacity)
            if partner is None:
                break
            bins = int(left[size] if partner == 0 else left[size] // 2 if partner == size else min(left[size], left[partner]))
            if partner == size:
                place(size, 2 * bins, plan.bins, 2, 0)
            else:
                place(size, bins, plan.bins, 1, 0)
                if partner:
                    place(partner, bins, plan.bins, 1, size)
            plan.bins += bins
    plan.fixed_bins = plan.bins

    rooms: list[int] = []
    ranges: dict[int, list[tuple[int, int]]] = {}

    def keep(room: int, first_bin: int, bins: int) -> None:
        if room and bins:
            if room not in ranges:
                ranges[room] = []
                insort(rooms, room)
            ranges[room].append((first_bin, bins))

    for size in reversed(present):
        while left[size]:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                first_bin, bins = ranges[room].pop()
                if not ranges[room]:
                    del ranges[room], rooms[at]
            else:
                room, first_bin, bins = capacity, plan.bins, -(-int(left[size]) // (capacity // size))
                plan.bins += bins
            per_bin, items = room // size, int(left[size])
            full = min(bins, items // per_bin)
            if full:
                place(size, full * per_bin, first_bin, per_bin, capacity - room)
                keep(room - per_bin * size, first_bin, full)
            rest = int(left[size])
            if full < bins and rest:
                place(size, rest, first_bin + full, rest, capacity - room)
                keep(room - rest * size, first_bin + full, 1)
                full += 1
            keep(room, first_bin + full, bins - full)
    plan.rows.sort()
    return plan
