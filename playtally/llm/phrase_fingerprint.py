"""Fingerprints of texts from the phrases of a Lempel-Ziv parse.

A text is cut into phrases, each the shortest string not among the phrases before it (LZ78).
Texts that would compress well together share many phrases. The fingerprint holds the smallest
phrase hash in each of 128 hash ranges; the share of equal entries estimates how much the phrase
sets of two texts overlap.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.text_blocks import mix

RANGES = 128
# Documents per range of neighbouring ids, and the most ranges, one number of each of which
# goes to every task.
RANGE_DOCUMENTS = 5_000
MAX_RANGES = 20_000
_TEXTS_TOGETHER = 64
_NO_ID = -(2**63)
_FACTOR = 0x9E3779B97F4A7C15
_EMPTY = np.iinfo(np.uint64).max


def lz_phrases(text: str, known: set[str] | None = None) -> list[str]:
    """The new phrases of ``text`` in order; ``known`` holds earlier ones and is extended."""
    known = set() if known is None else known
    phrases: list[str] = []
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in known:
            known.add(phrase)
            phrases.append(phrase)
            phrase = ""
    return phrases


def _hashes(phrases: list[str]) -> np.ndarray:
    """64-bit hash of each phrase."""
    codes = np.frombuffer("".join(phrases).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, phrases), np.int64, len(phrases))
    if not len(codes):
        return np.zeros(0, np.uint64)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    powers = np.full(int(lengths.max()) + 1, _FACTOR, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    return mix(np.add.reduceat(mix(codes + np.uint64(1)) * powers[place], starts))


def _least(owners: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """Smallest hash of each owner in each hash range."""
    least = np.full(count * RANGES, _EMPTY)
    np.minimum.at(least, owners * RANGES + (hashes >> np.uint64(57)).astype(np.int64), hashes)
    return least.reshape(count, RANGES)


def _signatures(least: np.ndarray) -> np.ndarray:
    """16-bit entries; 0 marks a range without phrases."""
    return np.where(least == _EMPTY, 0, (mix(least) % np.uint64(65535)).astype(np.uint16) + 1).astype("<u2")


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal entries among those that either signature has; 1 for two empty ones."""
    used = ((a > 0) | (b > 0)).sum(-1)
    return np.where(used == 0, 1.0, ((a == b) & (a > 0)).sum(-1) / np.maximum(used, 1))


def fingerprint_pairs(texts: list[str], edited: list[str], kept: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of texts and of edited texts that agree in their first ``kept`` characters.

    The parse of the common part is done once.
    """
    phrases, extra, owners, shared, extra_owners = [], [], [], [], []
    for i, (text, other, same) in enumerate(zip(texts, edited, kept, strict=True)):
        own = lz_phrases(text)
        ends = list(accumulate(map(len, own)))
        common = bisect_right(ends, same)
        more = lz_phrases(other[ends[common - 1] if common else 0 :], set(own[:common]))
        phrases += own
        extra += more
        owners.append(np.full(len(own), i))
        shared.append(np.arange(len(own)) < common)
        extra_owners.append(np.full(len(more), i))
    if not texts:
        return np.zeros((0, RANGES), "<u2"), np.zeros((0, RANGES), "<u2")
    hashes, more_hashes = _hashes(phrases), _hashes(extra)
    owner, common = np.concatenate(owners), np.concatenate(shared)
    both = np.minimum(_least(owner[common], hashes[common], len(texts)), _least(np.concatenate(extra_owners), more_hashes, len(texts)))
    return _signatures(_least(owner, hashes, len(texts))), _signatures(both)


def _with_next_text(docs: DataFrame) -> DataFrame:
    """Partitions of ``range, guest, doc_id, text`` in which each own row is followed by the next document.

    Documents are dealt by ranges of ids, so a hot id range is no hot spot. The first document of
    each range is also a guest at the end of the range before it, that of the first range at the
    end of the last one.
    """
    ids = docs.select("order_id")
    count = ids.count()
    ranges = max(1, min(MAX_RANGES, -(-count // RANGE_DOCUMENTS)))
    tops = ids.repartitionByRange(ranges, F.desc("order_id")).groupBy(F.spark_partition_id()).agg(F.max("order_id").alias("top"))
    tops = sorted({row["top"] for row in tops.collect()}, reverse=True)  # at most MAX_RANGES numbers
    bounds = np.array([-(top + 1) for top in tops], np.int64)  # ascending; -(x + 1) cannot overflow

    @F.pandas_udf("int")
    def range_of(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, -(values.to_numpy(np.int64) + 1), side="right") - 1)

    first = [(i, top, (i - 1) % len(tops)) for i, top in enumerate(tops)]
    heads = docs.sparkSession.createDataFrame(first, "range int, top long, host int")
    own, guest = F.struct("range", F.lit(False).alias("guest")), F.struct(F.col("host").alias("range"), F.lit(True).alias("guest"))
    places = F.explode(F.when(F.col("order_id") == F.col("top"), F.array(own, guest)).otherwise(F.array(own)))
    return (
        docs.withColumn("range", range_of("order_id"))
        .join(F.broadcast(heads), "range")
        .withColumn("at", places)
        .select("at.range", "at.guest", "doc_id", "order_id", "text")
        .repartition("range")
        .sortWithinPartitions("range", "guest", F.desc("order_id"), F.xxhash64("text"))
        .select("range", "guest", "doc_id", "text")
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs(doc_id, text, ...)`` and an edited version of it.

    The edited text has its last third replaced by as many characters from the start of the next
    document, in descending order of ids; the first document follows the last. Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``, the last two
    being the likeness to the edited text and to the next document.

    Null texts are empty; two texts without phrases have the likeness 1. Rows that repeat an id
    follow each other in the order of their texts' hashes; null ids come last. Other columns are
    ignored; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for first in range(0, batch.num_rows, _TEXTS_TOGETHER):
                held += zip(*(column.slice(first, _TEXTS_TOGETHER).to_pylist() for column in batch.columns), strict=True)
                if len(held) > 1:
                    yield _compare(held)
                    held = held[-1:]

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(_NO_ID)).alias("order_id"))
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _with_next_text(rows).mapInArrow(run, schema)


def _compare(rows: list[tuple]) -> pa.RecordBatch:
    """Result rows for all but the last of neighbouring ``(range, guest, doc_id, text)`` rows."""
    texts = [row[3] for row in rows]
    kept = [len(text) - len(text) // 3 for text in texts]
    edited = [text[:same] + after[: len(text) - same] for text, same, after in zip(texts, kept, texts[1:], strict=False)] + [texts[-1]]
    own, other = fingerprint_pairs(texts, edited, kept)
    wanted = [i for i, row in enumerate(rows[:-1]) if not row[1]]
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    columns = [
        pa.array([rows[i][2] for i in wanted], pa.int64()),
        pa.array([len(texts[i]) for i in wanted], pa.int64()),
        pa.array([hashlib.sha256(edited[i].encode("utf-8", "surrogatepass")).hexdigest() for i in wanted], pa.string()),
        pa.array([base64.b64encode(own[i].tobytes()).decode() for i in wanted], pa.string()),
        pa.array([base64.b64encode(other[i].tobytes()).decode() for i in wanted], pa.string()),
        pa.array(likeness(own, other)[wanted], pa.float64()),
        pa.array(likeness(own[:-1], own[1:])[wanted], pa.float64()),
    ]
    return pa.RecordBatch.from_arrays(columns, names)
