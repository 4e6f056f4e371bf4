"""Restart positions, consumer lag, fail-fast decoding and plan shapes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playtally.operators import messages, offsets
from playtally.operators.joins import broadcast_if_small
from playtally.operators.window_counts import window_genre_counts, with_event_time
from playtally.plans import topic_jobs
from playtally.sources import tables

MSGS = "topic string, kafka_partition int, msg_offset bigint"
COMMITS = "commit_id bigint, topic string, kafka_partition int, next_offset bigint, committed_at timestamp, run_id string"


def test_restart_positions_and_lag(spark):
    t = dt.datetime(2026, 3, 2)
    msgs = spark.createDataFrame(
        [("music-plays", p, o) for p, offs in {0: range(100, 120), 1: range(5, 15), 2: range(0, 3)}.items() for o in offs],
        MSGS,
    )
    commits = spark.createDataFrame(
        [
            (1, "music-plays", 0, 110, t, "run-1"),
            (1, "music-plays", 0, 110, t, "run-1"),  # logged twice
            (2, "music-plays", 0, 115, t + dt.timedelta(hours=1), "run-1"),
            (3, "music-plays", 0, 104, t + dt.timedelta(hours=2), "reset-1"),  # moved back
            (4, "music-plays", 1, 9, t, "run-1"),
            (5, "music-plays", 1, 12, t, "run-2"),  # same time: the larger id wins
            (6, "other-topic", 2, 2, t, "run-1"),
            (7, "music-plays", 9, 50, t, "run-1"),  # partition with no messages
        ],
        COMMITS,
    )
    lag = {r.kafka_partition: (r.restart_offset, r.end_offset, r.pending) for r in offsets.consumer_lag(msgs, commits).collect()}
    assert lag == {0: (104, 120, 16), 1: (12, 15, 3), 2: (0, 3, 3)}
    resumed = offsets.messages_from_positions(msgs, offsets.collect_positions(commits))
    assert resumed.count() == 16 + 3 + 3


def test_offset_batches_start_at_each_partitions_first_offset(spark):
    msgs = spark.createDataFrame([("m", 0, o) for o in range(7, 30)] + [("m", 1, o) for o in range(0, 11)], MSGS)
    got = {(r.kafka_partition, r.msg_offset): r.batch_no for r in offsets.with_offset_batch(msgs).collect()}
    assert got[(0, 7)] == 0 and got[(0, 16)] == 0 and got[(0, 17)] == 1 and got[(1, 10)] == 1


def _topic(spark, payloads):
    rows = [(0, i, dt.datetime(2026, 3, 2) + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "kafka_partition int, msg_offset bigint, broker_ts timestamp, value binary")


def test_failfast_decode_raises_at_an_unusable_payload(spark):
    # Made-up payloads; the second one is damaged.
    decoded = messages.decode_messages(_topic(spark, [b'{"genre": "pop"}', b"{bad", b'{"genre": "jazz"}']))
    with pytest.raises(Exception, match="unusable payload at partition 0 offset 1"):
        topic_jobs.failfast_events(decoded).collect()
    clean = messages.decode_messages(_topic(spark, [b'{"genre": "pop"}']))
    assert topic_jobs.failfast_events(clean).count() == 1


def test_window_counts_plan_has_one_exchange_pruned_scan_and_no_python(spark, data_dir):
    counts = window_genre_counts(with_event_time(tables.plays(spark, f"{data_dir}/sf0.01")))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan
    assert "ReadSchema: struct<genre:string,timestamp:string>" in plan


def test_decoding_parses_each_payload_once(spark, data_dir):
    events = messages.timed_events(messages.decode_messages(tables.play_messages(spark, f"{data_dir}/sf0.01")))
    plan = window_genre_counts(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert plan.count("jsonObjectKeys") == 1


@pytest.mark.parametrize("limit", [3, 100])
def test_join_side_is_computed_once(spark, limit):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count(value):
        seen.add(1)
        return value

    side = broadcast_if_small(spark.range(50).select(count("id").alias("id")), max_rows=limit)
    assert spark.range(80).join(side, "id").count() == 50 and seen.value == 50
