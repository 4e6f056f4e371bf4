"""A table of listening sessions, kept up to date while plays stream in.

Each listener's sessions are kept as state, so a late play can extend a session that is already
written or join two of them, however late it comes. State is keyed by listener and, within, by the
period of ``PERIOD_DAYS`` in which sessions start: a batch reads the periods around its plays, not a
listener's whole history.

A micro-batch appends the sessions that it changed to the table, and a removal for each session that
became part of an earlier one. Sessions only ever grow or join, so of all rows for a listener and start
the largest counts, unless there is a removal; no order of rows is needed.

Plays are reduced to one row per listener and slot (as long as the session gap) within each Arrow
batch before they go to the task that holds the listener's state, so a listener with a large share of
the traffic sends few rows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

from playtally import fs
from playtally.operators.listening import DEFAULT_GAP_SECONDS
from playtally.operators.messages import decode_messages, timed_events

DAY = 24 * 3600 * 1_000_000
PERIOD_DAYS = 28
_SPANS = "user_id string, first bigint, last bigint, plays bigint"
_CHANGES = "user_id string, session_start timestamp, session_end timestamp, total_plays bigint, removed boolean"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Span(NamedTuple):
    """Plays without a long pause: times of the first and the last in microseconds, and their number."""

    first: int
    last: int
    plays: int


def join_spans(spans: Iterable[Span], gap: int) -> list[Span]:
    """Spans less than ``gap`` apart become one; the result is in order of time."""
    joined: list[Span] = []
    for span in sorted(spans):
        if joined and span.first - joined[-1].last < gap:
            before = joined.pop()
            span = Span(before.first, max(before.last, span.last), before.plays + span.plays)
        joined.append(span)
    return joined


class SessionKeeper(StatefulProcessor):
    """Joins new plays with a listener's stored sessions and returns what changed."""

    def __init__(self, gap: int, period: int):
        self.gap, self.period = gap, period

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.periods = handle.getMapState("sessions", "period bigint", "spans array<struct<first:bigint,last:bigint,plays:bigint>>")

    def _near(self, added: list[Span]) -> dict[int, list[Span]]:
        """Stored sessions of all periods in which one that touches ``added`` may have started."""
        known, near = sorted(period for (period,) in self.periods.keys()), set()
        for span in added:
            # The last period with a session before the span's own, these, and one that begins within the gap.
            here = bisect_left(known, span.first // self.period)
            near.update(known[max(here - 1, 0) : bisect_right(known, (span.last + self.gap) // self.period)])
        return {period: [Span(*s) for s in self.periods.getValue((period,))[0]] for period in near}

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        added = join_spans((Span(r.first, r.last, r.plays) for r in rows), self.gap)
        stored = self._near(added)
        before = {span for spans in stored.values() for span in spans}
        after = join_spans([*before, *added], self.gap)
        by_period: dict[int, list[Span]] = {period: [] for period in stored}
        for span in after:
            by_period.setdefault(span.first // self.period, []).append(span)
        for period, spans in by_period.items():
            if not spans:
                self.periods.removeKey((period,))
            elif spans != stored.get(period):
                self.periods.updateValue((period,), ([tuple(s) for s in spans],))
        starts = {span.first for span in after}
        for span in after:
            if span not in before:
                yield Row(user_id=key[0], first=span.first, last=span.last, plays=span.plays)
        for span in before:
            if span.first not in starts:
                yield Row(user_id=key[0], first=span.first, last=None, plays=None)

    def close(self) -> None:
        pass


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last time and number of plays per listener and slot of ``user_id, slot, micros`` rows."""
    for batch in batches:
        found = pa.Table.from_batches([batch]).group_by(["user_id", "slot"]).aggregate([("micros", "min"), ("micros", "max"), ("micros", "count")])
        yield from found.select(["user_id", "micros_min", "micros_max", "micros_count"]).rename_columns(["user_id", "first", "last", "plays"]).to_batches()


def keep_sessions(source: DataFrame, folder: str, gap_seconds: int = DEFAULT_GAP_SECONDS, period_days: int = PERIOD_DAYS) -> None:
    """Bring the session table in ``folder`` up to date with all topic messages that the streaming
    ``source`` holds now, then stop.

    A later call with the same folder continues where this one ended; it must use the same gap and period.
    """
    gap = int(gap_seconds) * 1_000_000
    if gap <= 0:
        raise ValueError("gap_seconds must be positive")
    spark = source.sparkSession
    micros = F.unix_micros("event_time")
    plays = timed_events(decode_messages(source, ())).where(F.col("event_time").isNotNull() & (F.col("user_id") != ""))
    spans = plays.select("user_id", (micros - F.pmod(micros, F.lit(gap))).alias("slot"), micros.alias("micros")).mapInArrow(_reduce, _SPANS)
    changes = spans.groupBy("user_id").transformWithState(SessionKeeper(gap, period_days * DAY), _SPANS, "Append", "None")
    table = changes.select(
        "user_id",
        F.timestamp_micros("first").alias("session_start"),
        F.timestamp_micros("last").alias("session_end"),
        F.col("plays").alias("total_plays"),
        F.col("last").isNull().alias("removed"),
    )
    # Map state needs the RocksDB store; other queries of the session keep theirs.
    former = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        query = table.writeStream.format("parquet").option("path", f"{folder}/sessions").option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    finally:
        spark.conf.set(_PROVIDER, former)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, session_start, session_end, total_plays`` of the table as it is now."""
    if not fs.has_data_files(spark, f"{folder}/sessions"):
        return spark.createDataFrame([], _CHANGES).drop("removed")
    rows = spark.read.schema(_CHANGES).parquet(f"{folder}/sessions")
    latest = rows.groupBy("user_id", "session_start").agg(F.max("session_end").alias("session_end"), F.max("total_plays").alias("total_plays"), F.max("removed").alias("removed"))
    return latest.where("not removed").drop("removed")
