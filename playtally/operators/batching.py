"""Cutting an arrival order into consumer batches.

* ``with_seq_batch`` - batch = arrival sequence div batch size (sequence numbers given).
* ``offsets.with_offset_batch`` - batch = (offset - the partition's first offset) div batch size.
* ``with_arrival_batch`` - batch = place in the global arrival order div batch size.
* ``with_size_or_time_batch`` - the consumer's rule: a batch closes at its tenth message
  or at a message that arrives sixty seconds or more after the last close.
* ``file_batch_counts`` - one batch per dropped file, in modification-time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playtally.operators.ordering import with_position
from playtally.operators.window_counts import window_genre_counts
from playtally.schema import DEFAULT_BATCH_SIZE


def with_seq_batch(df: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE, seq_col: str = "seq") -> DataFrame:
    """Add ``batch_id = seq div batch_size``."""
    return df.withColumn("batch_id", F.floor(F.col(seq_col) / F.lit(batch_size)).cast("bigint"))


def file_batch_counts(timed: DataFrame) -> DataFrame:
    """Partial counts per file batch, window and genre.

    A file is all rows sharing ``file_name``; ``batch_no`` is its 1-based place in order of
    modification time, then name. Rows are first reduced to counts per file, window and
    genre, so only those partial rows meet the (distributed) file numbering in a join.
    """
    per_file = window_genre_counts(timed, keys=("file_name",))
    files = timed.groupBy("file_name").agg(F.min("file_mtime").alias("file_mtime"))
    numbered = with_position(files, [F.col("file_mtime"), F.col("file_name")], "pos").select(
        "file_name", (F.col("pos") + 1).alias("batch_no")
    )
    return per_file.join(numbered, "file_name").select(
        "batch_no", "window_start", "window_end", "genre", "count"
    )


def with_arrival_batch(positioned: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE, position_col: str = "position") -> DataFrame:
    """Add ``batch_no``: 1 for places 0 to ``batch_size - 1`` of the arrival order, 2 for the
    next ``batch_size``, and so on."""
    return positioned.withColumn(
        "batch_no", (F.floor(F.col(position_col) / F.lit(batch_size)) + 1).cast("bigint")
    )


def arrival_order(df: DataFrame, position_col: str = "position") -> DataFrame:
    """Number messages by arrival: broker time, then partition, then offset."""
    return with_position(df, [F.col("broker_ts"), F.col("kafka_partition"), F.col("msg_offset")], position_col)


# ---------------------------------------------------------------------------------------
# Size-or-time batches.
#
# The consumer closes its open batch after a message joins when the batch holds
# ``batch_size`` messages or the message arrived ``flush_seconds`` or more after the last
# close (the first close time is the first message's arrival). After any close the state
# is fully determined by the closing message, so the closes form a chain
# ``next(p) = min(p + batch_size, first q with t[q] >= t[p] + flush)``.
#
# The arrival order is cut into chunks of ``chunk_rows`` places, each shipped with
# ``batch_size`` neighbouring rows on both sides. The last close before a chunk lies in the
# ``batch_size`` places before it, so a first pass follows the chain from each of those
# candidates (chains merge quickly) and reports, per candidate, the last close inside the
# chunk and the number of closes. These per-chunk maps compose associatively, so they are
# linked by a three-phase scan: maps are composed within blocks of chunks in parallel,
# only the block maps (at most ``batch_size`` rows per block) are linked on the driver,
# and each block then resolves its chunks' entries in parallel. A last pass labels every
# row from its chunk's true entry. No group exceeds ``chunk_rows + 2 * batch_size`` rows
# or ``chunks_per_block * batch_size`` summary rows, whatever the data's skew.
# ---------------------------------------------------------------------------------------

_SUMMARY_SCHEMA = "_chunk long, entry long, exit long, closes long"
_BLOCK_SCHEMA = "_block long, entry long, exit long, closes long"
_RESOLVED_SCHEMA = "_chunk long, _entry long, _before long"

# Bounds of a chunk of the arrival order handled by one pandas call. The upper one bounds the
# memory of a Python worker, which holds a whole chunk with all columns.
MIN_CHUNK_ROWS = 10_000
MAX_CHUNK_ROWS = 100_000


def default_chunk_rows(total: int, cores: int) -> int:
    """Rows of a chunk when ``total`` rows are cut for ``cores`` cores."""
    return min(MAX_CHUNK_ROWS, max(MIN_CHUNK_ROWS, -(-total // (2 * cores))))


def _scan_functions(chunk_rows, size, flush_us, total, out_columns):
    """The two per-chunk pandas functions. Everything they use is defined here, so they
    ship to Python workers by value and need no import of this package there."""

    import numpy as np
    import pandas as pd

    def local_arrays(pdf, with_virtual_start):
        pdf = pdf.sort_values("_pos", kind="stable")
        pos = pdf["_pos"].to_numpy(dtype="int64")
        t_us = pdf["_t"].to_numpy(dtype="int64")
        if with_virtual_start:
            # A virtual close just before the first message, at the first message's time.
            pos = np.concatenate([np.array([-1], dtype="int64"), pos])
            t_us = np.concatenate([t_us[:1], t_us])
        return pdf, pos, t_us

    def next_closes(pos, t_us):
        """For every local index, the local index of the next close, or -1 for none."""
        n = len(pos)
        here = np.arange(n)
        # The first later message at least flush_us after this close (never this one).
        by_time = np.maximum(here + 1, np.searchsorted(t_us, t_us + flush_us, side="left"))
        nxt = np.minimum(here + size, by_time)
        ok = nxt < n
        ok[ok] = pos[nxt[ok]] < total
        return np.where(ok, nxt, -1).tolist()

    def summarize(pdf):
        chunk = int(pdf["_chunk"].iloc[0])
        a, b = chunk * chunk_rows, min((chunk + 1) * chunk_rows, total)
        _, pos, t_us = local_arrays(pdf, chunk == 0)
        following = next_closes(pos, t_us)
        candidates = []
        for i in range(len(pos)):
            if pos[i] >= a:
                break
            nxt = following[i]
            if nxt < 0 or pos[nxt] >= a:
                candidates.append(i)
        rows = []
        seen = {}  # local index of a close -> (exit local index, closes after it to the exit)
        for start in candidates:
            path = []
            i = exit_i = start
            merged = None
            while True:
                nxt = following[i]
                if nxt < 0 or pos[nxt] >= b:
                    break
                if nxt in seen:
                    merged = seen[nxt]
                    break
                path.append(nxt)
                i = exit_i = nxt
            tail = 0
            if merged is not None:
                exit_i, tail = merged[0], merged[1] + 1
            for k, idx in enumerate(path):
                seen[idx] = (exit_i, len(path) - k - 1 + tail)
            rows.append((chunk, int(pos[start]), int(pos[exit_i]), len(path) + tail))
        return pd.DataFrame(rows, columns=["_chunk", "entry", "exit", "closes"])

    def label(pdf):
        chunk = int(pdf["_chunk"].iloc[0])
        entry = int(pdf["_entry"].iloc[0])
        before = int(pdf["_before"].iloc[0])
        a, b = chunk * chunk_rows, min((chunk + 1) * chunk_rows, total)
        pdf, pos, t_us = local_arrays(pdf, chunk == 0)
        following = next_closes(pos, t_us)
        # Follow the chain from the chunk's entry close to the first close at or after b.
        i = int(np.searchsorted(pos, entry))
        closes = [i]
        while pos[i] < b:
            nxt = following[i]
            if nxt < 0:
                break
            closes.append(nxt)
            i = nxt
        close_pos = pos[np.array(closes, dtype="int64")]
        own = pdf[(pdf["_pos"] >= a) & (pdf["_pos"] < b)].copy()
        x = own["_pos"].to_numpy(dtype="int64")
        # k = closes before x in the list; the first of them is the entry close.
        k = np.searchsorted(close_pos, x, side="left")
        prev_close = close_pos[k - 1]
        has_next = k < len(close_pos)
        next_pos = np.where(has_next, close_pos[np.minimum(k, len(close_pos) - 1)], total - 1)
        # Closes before the chunk, plus those in [a, x), plus one.
        own["batch_no"] = before + k
        own["batch_size"] = (next_pos - prev_close).astype("int32")
        return own[list(out_columns)]

    return summarize, label


def _link_functions():
    """Pandas functions that compose per-chunk maps into block maps and resolve each
    chunk's entry inside a block. Self-contained, like ``_scan_functions``."""

    import pandas as pd

    def maps_of(pdf):
        maps = {}
        for chunk, entry, exit_pos, closes in pdf[["_chunk", "entry", "exit", "closes"]].itertuples(index=False):
            maps.setdefault(int(chunk), {})[int(entry)] = (int(exit_pos), int(closes))
        return maps

    def compose_block(pdf):
        block = int(pdf["_block"].iloc[0])
        maps = maps_of(pdf)
        chunks = sorted(maps)
        rows = []
        for start in maps[chunks[0]]:
            entry, total = start, 0
            for chunk in chunks:
                entry, closes = maps[chunk][entry]
                total += closes
            rows.append((block, start, entry, total))
        return pd.DataFrame(rows, columns=["_block", "entry", "exit", "closes"])

    def resolve_block(pdf):
        maps = maps_of(pdf)
        entry, before = int(pdf["_block_entry"].iloc[0]), int(pdf["_block_before"].iloc[0])
        rows = []
        for chunk in sorted(maps):
            rows.append((chunk, entry, before))
            entry, closes = maps[chunk][entry]
            before += closes
        return pd.DataFrame(rows, columns=["_chunk", "_entry", "_before"])

    return compose_block, resolve_block


def _link_on_driver(maps, key: str, count: int) -> list[tuple[int, int, int]]:
    """Chain ``count`` consecutive maps (rows of ``key, entry, exit, closes``) from the
    virtual start: ``(key, entry, closes before)`` for each."""
    by_key: dict[int, dict[int, tuple[int, int]]] = {}
    for r in maps:
        by_key.setdefault(r[key], {})[r["entry"]] = (r["exit"], r["closes"])
    linked = []
    entry, before = -1, 0
    for k in range(count):
        linked.append((k, entry, before))
        entry, closes = by_key[k][entry]
        before += closes
    return linked


def with_size_or_time_batch(
    positioned: DataFrame,
    batch_size: int = DEFAULT_BATCH_SIZE,
    flush_seconds: float = 60,
    time_col: str = "broker_ts",
    position_col: str = "position",
    chunk_rows: int | None = None,
    chunks_per_block: int = 1000,
) -> DataFrame:
    """Add ``batch_no`` (from 1) and ``batch_size`` under the size-or-time rule.

    ``positioned`` holds dense 0-based arrival positions in ``position_col`` (see
    ``arrival_order``) and arrival times in ``time_col`` that do not decrease along them.
    ``chunk_rows`` defaults to about two chunks per core, at most ``MAX_CHUNK_ROWS``;
    ``chunks_per_block`` chunks are linked together in one task.
    """
    spark = positioned.sparkSession
    total = positioned.count()
    if chunk_rows is None:
        chunk_rows = default_chunk_rows(total, spark.sparkContext.defaultParallelism)
    if chunk_rows < batch_size:
        raise ValueError("chunk_rows must be at least batch_size")
    if total == 0:
        return positioned.withColumn("batch_no", F.lit(None).cast("bigint")).withColumn(
            "batch_size", F.lit(None).cast("int")
        ).limit(0)
    flush_us = int(round(flush_seconds * 1_000_000))
    pos = F.col(position_col)
    home = F.floor(pos / F.lit(chunk_rows))
    last_chunk = (total - 1) // chunk_rows
    in_chunk = pos - home * F.lit(chunk_rows)
    chunk_ids = F.array_compact(
        F.array(
            home,
            F.when((in_chunk >= chunk_rows - batch_size) & (home < last_chunk), home + 1),
            F.when((in_chunk < batch_size) & (home > 0), home - 1),
        )
    )
    base = positioned.withColumn("_pos", pos).withColumn("_t", F.unix_micros(F.col(time_col)))
    spread = base.withColumn("_chunk", F.explode(chunk_ids.cast("array<bigint>")))

    out_columns = [*positioned.columns, "batch_no", "batch_size"]
    summarize, label = _scan_functions(chunk_rows, batch_size, flush_us, total, out_columns)
    summaries = (
        spread.select("_chunk", "_pos", "_t")
        .groupBy("_chunk")
        .applyInPandas(summarize, _SUMMARY_SCHEMA)
        .withColumn("_block", F.floor(F.col("_chunk") / F.lit(chunks_per_block)).cast("bigint"))
    )
    summaries = summaries.checkpoint(eager=True)
    compose_block, resolve_block = _link_functions()
    block_maps = summaries.groupBy("_block").applyInPandas(compose_block, _BLOCK_SCHEMA).collect()
    # At most batch_size rows per block of chunks reach the driver.
    linked = _link_on_driver(block_maps, "_block", last_chunk // chunks_per_block + 1)
    block_entries = spark.createDataFrame(linked, "_block long, _block_entry long, _block_before long")
    # One row per block of chunks, known here, so the broadcast is bounded.
    entries = summaries.join(F.broadcast(block_entries), "_block").groupBy("_block").applyInPandas(resolve_block, _RESOLVED_SCHEMA)

    out_schema = T.StructType(
        [*positioned.schema.fields, T.StructField("batch_no", T.LongType()), T.StructField("batch_size", T.IntegerType())]
    )
    # One row per chunk (last_chunk + 1 rows, known here), so the broadcast is bounded.
    labelled_in = spread.join(F.broadcast(entries), "_chunk")
    return labelled_in.groupBy("_chunk").applyInPandas(label, out_schema)
