"""Sketches against exact counts and ranks, on plays made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playtally.operators import concurrency, summaries
from playtally.operators.progress import commit_progress

START = dt.datetime(2026, 3, 2)


@pytest.fixture()
def plays(spark):
    rows = spark.range(400_000).withColumn("genre", F.when(F.col("id") % 4 == 0, "jazz").otherwise("pop"))
    seconds = (F.col("id") * 7 % 864_000).cast("int")
    late = F.pow(F.rand(3) * 30, 3)
    return rows.select(
        "genre",
        F.concat(F.lit("u"), (F.hash("id") % 60_000).cast("string")).alias("user_id"),
        F.timestamp_seconds(seconds + int(START.replace(tzinfo=dt.timezone.utc).timestamp())).alias("event_time"),
    ).withColumn("broker_ts", F.timestamp_micros(F.unix_micros("event_time") + (late * 1_000_000).cast("long")))


@pytest.mark.parametrize("span", [1, 7])
def test_audience_of_any_span(plays, spark, scratch, span):
    summaries.audience_summaries(plays).write.parquet(scratch + "/s")
    got = {(r.day, r.genre): r.listeners for r in summaries.rolling_audience(spark.read.parquet(scratch + "/s"), span).collect()}
    daily = plays.select(F.to_date("event_time").alias("day"), "genre", "user_id").distinct()
    later = daily.withColumn("day", F.explode(F.transform(F.sequence(F.lit(0), F.lit(span - 1)), lambda k: F.date_add("day", k))))
    exact = {(r.day, r.genre): r.n for r in later.groupBy("day", "genre").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert len(got) == 20 and max(exact.values()) > (1 << summaries.AUDIENCE_BITS if span == 7 else 0)
    assert all(abs(n - exact[key]) <= 0.04 * exact[key] for key, n in got.items())


def test_delay_quantiles_after_merging(plays, scratch, spark):
    summaries.delay_summaries(plays).write.parquet(scratch + "/s")
    delay = (F.unix_micros("broker_ts") - F.unix_micros("event_time")) / 1_000_000
    for r in summaries.delay_quantiles(spark.read.parquet(scratch + "/s")).collect():
        own = plays.where(F.col("genre") == r.genre).select(delay.alias("d")).persist()
        assert r.total_plays == own.count() and r.max_delay == own.agg(F.max("d")).first()[0]
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, upto = own.agg(F.count_if(F.col("d") < value), F.count_if(F.col("d") <= value)).first()
            assert below / r.total_plays <= q + 0.001 and upto / r.total_plays >= q - 0.001 and upto > below
        own.unpersist()


def test_peak_counts_both_ends_and_long_sessions(spark):
    at = [START + dt.timedelta(minutes=m) for m in range(0, 400)]
    rows = [(at[10], at[200]), (at[30], at[30]), (at[20], at[30]), (at[119], at[120]), (at[300], at[300])]
    got = concurrency.peak_concurrency(spark.createDataFrame(rows, "session_start timestamp, session_end timestamp")).collect()
    assert sorted(map(tuple, got)) == [(at[0], 3, at[30]), (at[60], 2, at[119]), (at[120], 2, at[120]), (at[180], 1, at[180]), (at[300], 1, at[300])]


def test_progress_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("playtally.operators.progress.BLOCK_OFFSETS", 4)
    monkeypatch.setattr("playtally.operators.progress.BLOCK_MICROS", 3_000_000)
    times = [START + dt.timedelta(seconds=s) for s in range(60)]
    messages = [("t", 0, 5 + i, times[i], times[(i * 7) % 40] if i % 3 else None) for i in range(40)]
    commits = [(i, "t", i % 2, offset, times[at], "r") for i, (offset, at) in enumerate([(5, 0), (5, 9), (6, 30), (6, 9), (17, 3), (2, 2), (45, 59), (90, 59), (22, 40)])]
    expected = []
    for commit_id, _, partition, offset, at, _ in commits:
        own = [m for m in messages if m[1] == partition]
        reached = max((m[4] for m in own if m[2] < offset and m[4]), default=None)
        expected.append((commit_id, partition, offset, at, reached, sum(m[2] >= offset and m[3] <= at for m in own)))
    topic = spark.createDataFrame(messages, "topic string, kafka_partition int, msg_offset long, broker_ts timestamp, event_time timestamp")
    log = spark.createDataFrame(commits * 2, "commit_id long, topic string, kafka_partition int, next_offset long, committed_at timestamp, run_id string")
    assert sorted(map(tuple, commit_progress(topic, log).collect())) == expected
