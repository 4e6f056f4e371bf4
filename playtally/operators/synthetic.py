"""Synthetic play traffic, described by requests of (rate, total or duration, start, seed).

A request asks for ``n`` events: ``total`` when ``duration`` is NULL, else
``rate * duration``. Event ``i`` (0 to n-1) happens at ``start + i / rate`` seconds,
truncated to the microsecond. Its user is ``u`` and a uniform integer 1000-9999, its
track ``t`` and a uniform integer 100000-999999, its genre uniform over the eight
genres; all draws are independent.

Draws are hashes of (seed, i, field), so a seeded request gives the same rows on every
run, for any partitioning and after any task retry. A request without a seed gets one
drawn once per run. Each request's events are cut into chunks of ``chunk_events`` that
are spread over tasks before they are expanded, so one huge request does not land in a
single task.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.event_time import render_iso_time
from playtally.schema import GENRES


def event_count(rate: Column, total: Column, duration: Column) -> Column:
    """Events a request asks for: ``total``, or ``rate * duration`` when a duration is set."""
    return F.when(duration.isNull(), total).otherwise(rate.cast("bigint") * duration.cast("bigint"))


def _draw(seed: Column, i: Column, field: str, low: int, high: int) -> Column:
    """Uniform integer in [low, high] from a 64-bit hash of (seed, i, field)."""
    return F.pmod(F.xxhash64(seed, i, F.lit(field)), F.lit(high - low + 1)) + F.lit(low)


def synthetic_plays(requests: DataFrame, chunk_events: int = 1_000_000, run_seed: int | None = None) -> DataFrame:
    """``request_id, topic, seq, event_time, user_id, track_id, genre, timestamp`` for every
    event of every request."""
    if run_seed is None:
        run_seed = random.SystemRandom().getrandbits(62)
    n = event_count(F.col("rate"), F.col("total"), F.col("duration"))
    chunks = F.when(
        n > 0, F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / F.lit(chunk_events)).cast("bigint"))
    ).otherwise(F.array().cast("array<bigint>"))
    seed = F.coalesce(F.col("seed").cast("bigint"), F.xxhash64(F.lit(run_seed), F.col("request_id")))
    planned = requests.select(
        "request_id", "topic", "rate", "start_ts", seed.alias("_seed"), n.alias("_n"), F.explode(chunks).alias("_chunk")
    )
    first = F.col("_chunk") * F.lit(chunk_events)
    last = F.least(F.col("_n"), first + F.lit(chunk_events)) - 1
    events = planned.repartition("request_id", "_chunk").select(
        "request_id", "topic", "rate", "start_ts", "_seed", F.explode(F.sequence(first, last)).alias("seq")
    )
    event_time = F.timestamp_micros(
        F.unix_micros(F.col("start_ts")) + F.floor(F.col("seq") * F.lit(1_000_000) / F.col("rate")).cast("bigint")
    )
    genres = F.array(*[F.lit(g) for g in GENRES])
    s, i = F.col("_seed"), F.col("seq")
    return events.select(
        "request_id",
        "topic",
        "seq",
        event_time.alias("event_time"),
        F.concat(F.lit("u"), _draw(s, i, "user", 1000, 9999).cast("string")).alias("user_id"),
        F.concat(F.lit("t"), _draw(s, i, "track", 100000, 999999).cast("string")).alias("track_id"),
        F.element_at(genres, _draw(s, i, "genre", 1, len(GENRES)).cast("int")).alias("genre"),
    ).withColumn("timestamp", render_iso_time("event_time"))
