"""Word splitting and hashing of whole columns of text with NumPy.

A word is a maximal run of bytes outside space, tab, line feed, vertical tab, form feed and
carriage return. Texts arrive as Arrow string arrays and are handled in blocks of about
``BLOCK_BYTES`` so that memory stays bounded; one longer text forms a block of its own.
Letters A-Z hash like a-z. No text is cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# Byte classes: 0 separates words; with ``split_symbols``, class 2 forms words of its own.
_WORDS = np.ones(256, np.uint8)
_WORDS[[9, 10, 11, 12, 13, 32]] = 0
_SYMBOLS = _WORDS.copy()
_SYMBOLS[[i for i in range(33, 127) if not chr(i).isalnum()]] = 2
_ROOT = 0x9E3779B97F4A7C15 | 1
_ROOT_INVERSE = pow(_ROOT, -1, 1 << 64)

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = values ^ (values >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        steps = np.full(max(length, BLOCK_BYTES * 2), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:length]


@dataclass
class WordBlock:
    """The words of consecutive texts: row ``first + i`` owns words ``bounds[i]:bounds[i+1]``."""

    first: int
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    _sums: np.ndarray

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte span, equal for equal (A-Z folded) text."""
        inverse = _power_table(_ROOT_INVERSE, len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def word_hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.bounds) - 1


def _block(data: np.ndarray, offsets: np.ndarray, first: int, classes: np.ndarray) -> WordBlock:
    size = len(data)
    kind = classes[data]
    edge = np.ones(size + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & (kind > 0))
    ends = np.flatnonzero(edge[1:] & (kind > 0)) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power_table(_ROOT, size), out=sums[1:])
    return WordBlock(first, np.searchsorted(starts, offsets), starts, ends, data, sums)


def word_blocks(texts: pa.Array, split_symbols: bool = False) -> Iterator[WordBlock]:
    """Split an Arrow string array into blocks of words; a null text has no words.

    With ``split_symbols``, runs of ASCII punctuation are words of their own.
    """
    classes = _SYMBOLS if split_symbols else _WORDS
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        low, high = int(offsets[first]), int(offsets[last])
        yield _block(data[low:high], offsets[first : last + 1] - low, first, classes)
        first = last


def shingles(block: WordBlock, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text its row and the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has one shingle, its whole word sequence; one without words, none.
    """
    words = block.word_hashes()
    factors = [np.uint64(pow(_ROOT, 2 * k + 1, 1 << 64)) for k in range(width)]
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k, factor in enumerate(factors):
        rolled += mix(words[k : len(words) - width + 1 + k] + np.uint64(k)) * factor
    rolled = mix(rolled)
    for i in range(len(block)):
        low, high = int(block.bounds[i]), int(block.bounds[i + 1])
        if high - low >= width:
            yield block.first + i, np.unique(rolled[low : high - width + 1])
        elif high > low:
            value = np.array([high - low], np.uint64)
            for k in range(low, high):
                value = mix(words[k : k + 1] + value * factors[0])
            yield block.first + i, value
        else:
            yield block.first + i, np.zeros(0, np.uint64)
