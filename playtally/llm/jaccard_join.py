"""Near-duplicate documents by an exact Jaccard join on word shingles.

Candidates are found by *parts*. The range of shingle hashes is cut into slightly more equal parts than
two linked sets of a size can have differences. As each difference spoils one part only, some parts of
linked sets hold exactly the same shingles. A key is the hash of all shingles in one part, so two texts
meet only where several shingles in a row of hashes agree: common wording, of which every large
collection has plenty, ties no texts that are not alike. Only the fullest parts of a set get keys, no
more than a linked set can differ in and a few it must share.

A key of one set only can have no partner, and of the others the rarest suffice, since linked sets
share more than one.

Sets that share such a key are tied to the smallest one (a star, not all pairs). Each
group of tied sets is compared in tasks of bounded size: a larger group is cut into blocks,
and every two blocks meet in one task. A task returns a spanning forest of its links, so the
output stays linear however many copies a group holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.components import connected_components
from playtally.llm.storage import materialize
from playtally.llm.text_blocks import mix, shingles, word_blocks
from playtally.operators.joins import broadcast_if_small

# Shingles that one block of a large group holds; a comparison task reads two blocks.
BLOCK_SHINGLES = 1_000_000
# Members of groups, three numbers each, that are sent to all texts; for more, the texts are shuffled.
MAX_MEMBERS_SENT = 1_000_000
# Heads are longer than a plain prefix by one shingle in so many.
_HEAD_PART = 10
# Linked sets have two parts in common, and one more for every so many parts.
_EQUAL_PART = 10
_SECOND_ORDER = np.uint64(0xD6E8FEB86659FD93)
_THIRD_ORDER = np.uint64(0xA0761D6478BD642F)


def _least_overlap(size, percent: int):
    """Overlap that a set of ``size`` needs with any linked partner."""
    return -(-size * percent // 100)


def _shared_in_head(size):
    """Elements that two linked heads share, by the smaller set's size."""
    return 1 + size // _HEAD_PART


def _head_length(size, percent: int):
    return size - _least_overlap(size, percent) + _shared_in_head(size)


@lru_cache(maxsize=4096)
def _band(size: int) -> tuple[int, int]:
    """Smallest and largest size of the band of sizes that ``size`` is in; a band spans about a half."""
    low = 1
    while True:
        high = low + low // 2
        if size <= high:
            return low, high
        low = high + 1


def _differences(sizes: int, percent: int) -> int:
    """Most shingles that only one of two linked sets has, by the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


def _shared_parts(parts: int) -> int:
    """Parts that linked sets have in common at least."""
    return 2 + parts // _EQUAL_PART


@lru_cache(maxsize=4096)
def _part_count(largest: int, percent: int) -> int:
    """Parts for linked sets whose smaller one has at most ``largest`` shingles; 0 if linked ones are equal."""
    differences = _differences(largest + 100 * largest // percent, percent)
    parts = differences + 2 if differences else 0
    while parts and parts - differences < _shared_parts(parts):
        parts += 1
    return parts


@lru_cache(maxsize=1024)
def _part_borders(parts: int) -> np.ndarray:
    return np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)


def part_keys(tokens: np.ndarray, percent: int) -> list[np.ndarray]:
    """Keys of the sorted ``tokens``, for each band of sizes that the smaller set of a link may be in.

    Only the fullest parts get a key: as many as the set can have differences with a partner in the
    band, and those that linked sets have in common at least. Equal parts are equally full, so both
    sets of a link rank what they share alike, and neither leaves out the first of it.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens * _SECOND_ORDER))])
    found = []
    size = _least_overlap(len(tokens), percent)
    while size <= len(tokens):
        low, high = _band(size)
        parts = _part_count(high, percent)
        if parts:
            ends = np.concatenate([[0], np.searchsorted(tokens, _part_borders(parts)), [len(tokens)]])
            place = np.arange(1, parts + 1, dtype=np.uint64) * _THIRD_ORDER + np.uint64(low)
            keys = mix(sums[ends[1:]] - sums[ends[:-1]] + mix(place))
            partner = high if len(tokens) > high else 100 * len(tokens) // percent
            kept = _differences(len(tokens) + partner, percent) + _shared_parts(parts)
            found.append(keys[np.lexsort((keys, -np.diff(ends)))[:kept]])
        size = high + 1
    return found


def _set_id(tokens: np.ndarray) -> int:
    """64-bit identity of a set of shingles."""
    total = np.add.reduce(tokens * _SECOND_ORDER)
    crossed = np.bitwise_xor.reduce(mix(tokens + np.uint64(len(tokens))))
    return int(mix(np.array([total ^ crossed], np.uint64)).view(np.int64)[0])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, row_key, n_shingles, set_id`` per row of ``docs(doc_id, row_key, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(2)):
                found = [(len(tokens), _set_id(tokens) if len(tokens) else None) for _, tokens in shingles(block, width)]
                sizes, ids = zip(*found, strict=True)
                rows = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
                    ["doc_id", "row_key", "n_shingles", "set_id"],
                )

    return docs.select("doc_id", "row_key", "text").mapInArrow(run, "doc_id long, row_key long, n_shingles long, set_id long")


def shingle_keys(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``set_id, keys`` of each text in ``docs`` that has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(0)):
                sets = [tokens for _, tokens in shingles(block, width) if len(tokens)]
                keys = [part_keys(tokens, percent) for tokens in sets]
                ends = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
                nested = pa.ListArray.from_arrays(ends, _lists([k for found in keys for k in found]))
                yield pa.RecordBatch.from_arrays([pa.array(map(_set_id, sets), pa.int64()), nested], ["set_id", "keys"])

    return docs.select("text").mapInArrow(run, "set_id long, keys array<array<long>>")


def rare_shared_keys(sets: DataFrame) -> DataFrame:
    """``set_id, token``: the keys under which each of ``sets(set_id, keys)`` meets its possible partners.

    The keys are by far the most data of the join, so they are shuffled only once.
    """
    bands = sets.select("set_id", F.explode("keys").alias("keys"))
    tokens = bands.select("set_id", F.size("keys").alias("parts"), F.explode("keys").alias("token"))
    holders = Window.partitionBy("token")
    counted = tokens.select("*", F.count("*").over(holders).alias("sets"), F.min("set_id").over(holders).alias("least"), F.max("set_id").over(holders).alias("most"))
    ranked = counted.where("least <> most").groupBy("set_id", "parts").agg(F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("shared"))
    places = F.size("shared") - (2 + F.floor(F.col("parts") / _EQUAL_PART)) + 1
    return (
        ranked.withColumn("places", places.cast("int"))
        .where("places > 0")
        .select("set_id", F.explode(F.expr("slice(shared, 1, places)")).alias("entry"))
        .select("set_id", F.col("entry.token").alias("token"))
    )


def tied_groups(rare: DataFrame) -> DataFrame:
    """``set_id, group``: sets connected through shared rare keys."""
    hubs = rare.groupBy("token").agg(F.min("set_id").alias("hub"), F.count("*").alias("sets")).where("sets > 1")
    ties = rare.join(hubs, "token").where("set_id <> hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    return connected_components(ties).select(F.col("node").alias("set_id"), F.col("component").alias("group"))


def _overlaps(found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(found, starts, dtype=np.int64)


def link_forest(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly what all pairs with Jaccard >= ``percent`` / 100 connect.

    Sets are probed one by one against all others. Once a few probes have shown the main
    component, its other members need no probe: every pair across components still has a
    probed end.
    """
    count = len(sets)
    if count < 2:
        return []
    sizes = np.array([len(s) for s in sets], np.int64)
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    heads = []
    for order in (None, _SECOND_ORDER):
        parts = []
        for i, tokens in enumerate(sets):
            part = slice(0, _head_length(len(tokens), percent))
            chosen = np.arange(part.stop) if order is None else np.argsort(mix(tokens * order), kind="stable")[part]
            parts.append(ids[bounds[i] + chosen])
        heads.append((np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])[:-1]])))
    component = np.arange(count)
    held = np.zeros(int(ids.max()) + 1, bool)
    links: list[tuple[int, int]] = []

    def probe(a: int) -> None:
        own = ids[bounds[a] : bounds[a + 1]]
        small, large = np.minimum(sizes, sizes[a]), np.maximum(sizes, sizes[a])
        open_ = (component != component[a]) & (100 * small >= percent * large)
        if not open_.any():
            return
        held[own] = True
        for tokens, starts in heads:
            open_ &= _overlaps(held[tokens], starts) >= _shared_in_head(small)
        for b in np.flatnonzero(open_):
            both = int(np.count_nonzero(held[ids[bounds[b] : bounds[b + 1]]]))
            if component[b] != component[a] and 100 * both >= percent * (sizes[a] + sizes[b] - both):
                links.append((a, int(b)))
                component[component == component[b]] = component[a]
        held[own] = False

    hubs = range(min(3, count))
    for a in hubs:
        probe(a)
    main = int(np.flatnonzero(component == np.bincount(component).argmax())[0])
    for a in range(len(hubs), count):
        if component[a] != component[main]:
            probe(a)
    return links


def set_links(members: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links between the sets of each group of ``members(group, set_id, tokens)``."""
    weights = members.groupBy("group").agg(F.ceil(F.sum(F.size("tokens")) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("sequence(0, greatest(blocks - 1, 0))"))
    dealt = (
        members.join(weights, "group")
        .withColumn("block", block)
        .withColumn("other", other)
        .where("blocks = 1 or block <> other")
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select("group", "low", "high", "set_id", "tokens")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_id")
        ids = rows["set_id"].to_numpy()
        links = link_forest([np.asarray(t, np.int64).view(np.uint64) for t in rows["tokens"]], percent)
        return pd.DataFrame({"a": ids[[a for a, _ in links]], "b": ids[[b for _, b in links]]}, dtype="int64")

    return dealt.groupBy("group", "low", "high").applyInPandas(compare, "a long, b long")


def _member_tokens(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Whole shingle sets of the ``members(row_key, set_id, group)``, read again from the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(2)):
                rows = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), _lists([t for _, t in shingles(block, width)])], ["group", "set_id", "tokens"]
                )

    texts = docs.join(broadcast_if_small(members, MAX_MEMBERS_SENT), "row_key").select("group", "set_id", "text")
    return texts.mapInArrow(run, "group long, set_id long, tokens array<long>")


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, group_id, row_key`` for every row of ``docs``.

    Two texts link when the Jaccard similarity of their sets of ``width``-word shingles
    (A-Z lower-cased) is at least ``percent`` / 100. ``component_id`` is the smallest id
    reachable by links, the row's own included. Linked rows, and only these, also share a
    ``group_id``; ``row_key`` is the hash of the row's id and text.

    Texts without words (null, empty, only white space) have no shingles, link with nothing
    and get their own id. Rows that repeat an id stay separate rows. A null id stays null
    and is never a component's id unless no linked row has one. Other columns are ignored.
    An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn(
        "row_key", F.xxhash64("doc_id", "text")
    )
    rows = materialize(shingle_sets(docs, width), "shingle-sets")
    firsts = materialize(rows.where("set_id is not null").groupBy("set_id").agg(F.min("row_key").alias("row_key")), "first-rows")
    copies = rows.where("set_id is not null").select("row_key").distinct().join(firsts, "row_key", "left_anti")
    different = docs.join(broadcast_if_small(copies, MAX_MEMBERS_SENT), "row_key", "left_anti")
    rare = materialize(rare_shared_keys(shingle_keys(different, width, percent)), "rare-keys")
    groups = tied_groups(rare)
    members = materialize(groups.join(firsts, "set_id"), "tied-sets")
    tokens = materialize(_member_tokens(docs.select("row_key", "text"), members, width), "tied-tokens")
    linked = connected_components(set_links(tokens, percent))
    return label_rows(rows, linked)


def label_rows(rows: DataFrame, linked: DataFrame) -> DataFrame:
    """Give each row the smallest ``doc_id`` of its component of sets."""
    group = F.coalesce("component", "set_id", "row_key").alias("group_id")
    grouped = rows.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").select("doc_id", "n_shingles", "row_key", "set_id", group)
    least = grouped.where("set_id is not null").groupBy("group_id").agg(F.min("doc_id").alias("component_id"))
    columns = ["doc_id", "n_shingles", "component_id", "group_id", "row_key"]
    alone = grouped.where("set_id is null").withColumn("component_id", F.col("doc_id"))
    return grouped.where("set_id is not null").join(least, "group_id").select(*columns).union(alone.select(*columns))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of linked texts in ``docs(doc_id, text, ...)``, that of the smallest id.

    All columns are kept. Texts without words are in no group, so they stay; a row repeated
    exactly stays once.
    """
    rows = near_duplicate_components(docs, width, percent)
    first = rows.groupBy("group_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    kept = first.select(F.col("first.row_key").alias("_row_key"))
    keyed = docs.withColumn("_row_key", F.xxhash64(F.col("doc_id").cast("long"), "text"))
    return keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")
