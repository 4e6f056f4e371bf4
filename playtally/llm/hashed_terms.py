"""Sparse feature vectors of whole texts: counts of hashed terms.

``ngram_terms`` counts words, punctuation runs and word pairs; a word followed by itself is
counted as a repetition, whatever the word, so repetitive text looks alike in any language.
``stem_terms`` lists words together with their first four and five bytes, so that a word
seen in one inflection is known in the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from playtally.llm.text_blocks import WordBlock, mix, word_blocks

_PAIR = np.uint64(0xA0761D6478BD642F)
_REPEATED = np.uint64(0xE7037ED1A0B428DB)


def _count(rows: np.ndarray, terms: np.ndarray, count: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each row, their counts and the rows' bounds."""
    keys, counts = np.unique((rows.astype(np.uint64) << np.uint64(bits)) | (terms >> np.uint64(64 - bits)), return_counts=True)
    bounds = np.searchsorted(keys, np.arange(count + 1, dtype=np.uint64) << np.uint64(bits))
    return (keys & np.uint64((1 << bits) - 1)).astype(np.int32), counts, bounds


def _rows(block: WordBlock) -> np.ndarray:
    return np.repeat(np.arange(len(block)), np.diff(block.bounds))


def ngram_terms(texts: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words and word pairs; values are counts scaled to unit length."""
    for block in word_blocks(texts, split_symbols=True):
        words, rows = block.word_hashes(), _rows(block)
        together = rows[1:] == rows[:-1]
        pairs = np.where(words[1:] == words[:-1], _REPEATED, mix(words[:-1] * _PAIR + words[1:]))
        ids, counts, bounds = _count(np.concatenate([rows, rows[1:][together]]), np.concatenate([words, pairs[together]]), len(block), bits)
        values = counts.astype(np.float64)
        squares = np.concatenate([[0.0], np.cumsum(values**2)])
        norms = np.sqrt(np.maximum(squares[bounds[1:]] - squares[bounds[:-1]], 1.0))
        yield ids, (values / np.repeat(norms, np.diff(bounds))).astype(np.float32), bounds


def stem_terms(texts: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words and their beginnings; every present term has the value 1."""
    for block in word_blocks(texts, split_symbols=True):
        rows, parts = _rows(block), [block.word_hashes()]
        for length in (4, 5):
            parts.append(mix(block.hash_spans(block.starts, np.minimum(block.starts + length, block.ends)) + np.uint64(length)))
        ids, _, bounds = _count(np.tile(rows, 3), np.concatenate(parts), len(block), bits)
        yield ids, np.ones(len(ids), np.float32), bounds


TermFunction = Callable[[pa.Array, int], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]
