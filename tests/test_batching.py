"""Arrival positions and consumer batching against plain-Python versions of the rules."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from playtally.operators import batching
from playtally.plans import topic_jobs
from playtally.sources import tables


def size_or_time_reference(times_us, size=10, flush_us=60_000_000):
    """The consumer's rule, message by message: (batch_no, batch_size) per message."""
    labels, batch, last_close, number = [], [], None, 1
    for t in times_us:
        if last_close is None:
            last_close = t
        batch.append(t)
        if len(batch) == size or t - last_close >= flush_us:
            labels.extend([(number, len(batch))] * len(batch))
            number, batch, last_close = number + 1, [], t
    labels.extend([(number, len(batch))] * len(batch))
    return labels


def _messages(spark, n, seed):
    rng = random.Random(seed)
    t = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(n):
        # Mostly dense arrivals with occasional long gaps and exact ties.
        gap = rng.choice([0, 0.5, 1, 2, 5, 30, 61, 200]) if rng.random() < 0.3 else rng.random() * 3
        t = t + dt.timedelta(seconds=gap)
        rows.append((rng.randrange(3), i, t))
    return spark.createDataFrame(rows, "kafka_partition int, msg_offset bigint, broker_ts timestamp")


@pytest.mark.parametrize("chunk_rows,chunks_per_block", [(10, 1), (10, 3), (13, 1000), (57, 2), (1000, 1000)])
def test_size_or_time_batches_match_the_rule(spark, chunk_rows, chunks_per_block):
    df = _messages(spark, 400, 7)
    positioned = batching.arrival_order(df)
    got = batching.with_size_or_time_batch(positioned, chunk_rows=chunk_rows, chunks_per_block=chunks_per_block).collect()
    ordered = sorted(got, key=lambda r: r.position)
    times = [int(r.broker_ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) for r in ordered]
    assert [(r.batch_no, r.batch_size) for r in ordered] == size_or_time_reference(times)


@pytest.mark.parametrize("size,flush_seconds", [(1, 60), (3, 5), (10, 0), (7, 0.5)])
def test_size_or_time_batches_other_parameters(spark, size, flush_seconds):
    positioned = batching.arrival_order(_messages(spark, 300, 11))
    got = batching.with_size_or_time_batch(positioned, batch_size=size, flush_seconds=flush_seconds, chunk_rows=23,
                                           chunks_per_block=4).collect()
    ordered = sorted(got, key=lambda r: r.position)
    times = [int(r.broker_ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) for r in ordered]
    assert [(r.batch_no, r.batch_size) for r in ordered] == size_or_time_reference(times, size, int(flush_seconds * 1_000_000))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_size_or_time_batches_on_the_topic(spark, data_dir, folder):
    messages = tables.play_messages(spark, f"{data_dir}/{folder}").select("broker_ts", "kafka_partition", "msg_offset")
    positioned = batching.arrival_order(messages)
    got = batching.with_size_or_time_batch(positioned, chunk_rows=2000, chunks_per_block=4).select(
        "position", F.unix_micros("broker_ts").alias("t"), "batch_no", "batch_size"
    ).collect()
    ordered = sorted(got, key=lambda r: r.position)
    assert [(r.batch_no, r.batch_size) for r in ordered] == size_or_time_reference([r.t for r in ordered])


def test_fixed_size_arrival_batches(spark):
    positioned = batching.arrival_order(_messages(spark, 35, 3))
    rows = batching.with_arrival_batch(positioned).collect()
    sizes = {}
    for r in rows:
        sizes[r.batch_no] = sizes.get(r.batch_no, 0) + 1
    assert sizes == {1: 10, 2: 10, 3: 10, 4: 5}


def test_chunks_of_a_larger_log_are_no_larger():
    assert batching.default_chunk_rows(10**9, cores=12) == batching.default_chunk_rows(3 * 10**6, cores=12) <= 100_000


def test_positions_carry_only_what_is_counted(spark, scratch):
    # A message made up for the test, and one that cannot be decoded.
    payloads = [bytearray(b'{"genre": "pop", "timestamp": "2026-03-02T00:00:05"}'), bytearray(b"{")]
    rows = [(0, i, dt.datetime(2026, 3, 2, 0, 0, i), value) for i, value in enumerate(payloads)]
    schema = "kafka_partition int, msg_offset bigint, broker_ts timestamp, value binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/play_messages.parquet")
    placed = topic_jobs._arrival_positions(spark, scratch)
    assert {*placed.columns} == {"broker_ts", "kafka_partition", "msg_offset", "genre", "event_time", "position"}
    assert placed.count() == 2
    assert [tuple(r) for r in topic_jobs.demo_batch_partial_counts(spark, scratch).collect()] == [(1, "2026-03-02 00:00:00", "2026-03-02 00:01:00", "pop", 1)]
