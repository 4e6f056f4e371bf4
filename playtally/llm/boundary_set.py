"""Compressed set of the byte offsets at which the characters of UTF-8 text begin.

The offsets are split into spans of 65,536. Each span is kept in the smallest of three
containers: a sorted array, a bitmap, or runs of consecutive offsets (plain ASCII text is a
single run). Running totals of the containers' sizes turn both questions, how many characters
begin before an offset and where the k-th one begins, into a search for the container and a
look inside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPAN = 1 << 16


class ArrayContainer:
    def __init__(self, members: np.ndarray):
        self.values = np.flatnonzero(members).astype(np.uint16)

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.values, offsets)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.values[ranks].astype(np.int64)


class BitmapContainer:
    """Bits in bytes, with the number of members before each byte."""

    def __init__(self, members: np.ndarray):
        self.bits = np.packbits(members, bitorder="little")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        byte, bit = offsets >> 3, offsets & 7
        lower = np.append(self.bits, 0)[byte] & ((1 << bit) - 1).astype(np.uint8)
        return self.before[byte] + np.bitwise_count(lower)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.before, ranks, side="right") - 1
        within = np.cumsum(np.unpackbits(self.bits[byte, None], axis=1, bitorder="little"), axis=1)
        return byte * 8 + np.argmax(within == (ranks - self.before[byte] + 1)[:, None], axis=1)


class RunContainer:
    """First offset of each run, with the number of members before it."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        self.starts, self.lengths = starts, ends - starts
        self.before = np.cumsum(self.lengths) - self.lengths

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.starts, offsets, side="right") - 1
        inside = self.before[run] + np.minimum(offsets - self.starts[run], self.lengths[run])
        return np.where(run < 0, 0, inside)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, side="right") - 1
        return self.starts[run] + ranks - self.before[run]


def _container(members: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    edges = np.flatnonzero(np.diff(members, prepend=False, append=False))
    # Two bytes for each value, one bit for each offset, or four bytes for each run.
    sizes = (2 * int(np.count_nonzero(members)), SPAN // 8, 2 * len(edges))
    if sizes[2] <= min(sizes[:2]):
        return RunContainer(edges[::2], edges[1::2])
    return ArrayContainer(members) if sizes[0] <= sizes[1] else BitmapContainer(members)


class BoundarySet:
    """Offsets in ``data`` (UTF-8 bytes) where a character begins, and the end of ``data``."""

    def __init__(self, data: np.ndarray):
        self.containers, sizes = [], [0]
        for low in range(0, len(data) + 1, SPAN):
            members = (data[low : low + SPAN] & 0xC0) != 0x80
            if low + SPAN > len(data):
                members = np.append(members, True)
            self.containers.append(_container(members))
            sizes.append(int(np.count_nonzero(members)))
        self.before = np.cumsum(sizes)

    def _split(self, which: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each container that is asked, with the places of its questions."""
        order = np.argsort(which, kind="stable")
        asked, firsts = np.unique(which[order], return_index=True)
        yield from zip(asked.tolist(), np.split(order, firsts[1:]), strict=False)

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """How many characters begin before each offset."""
        found = np.zeros(len(offsets), np.int64)
        for c, places in self._split(offsets // SPAN):
            found[places] = self.before[c] + self.containers[c].rank(offsets[places] - c * SPAN)
        return found

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Where the character with each number (from 0) begins."""
        found = np.zeros(len(ranks), np.int64)
        for c, places in self._split(np.searchsorted(self.before, ranks, side="right") - 1):
            found[places] = c * SPAN + self.containers[c].select(ranks[places] - self.before[c])
        return found
