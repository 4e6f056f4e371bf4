"""Properties that hold whatever the batching: partial counts add up to the whole."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playtally.operators import messages
from playtally.operators.window_counts import window_genre_counts
from playtally.plans import play_jobs, topic_jobs
from playtally.sources import tables, topic


def _summed(df) -> Counter:
    rows = df.groupBy("window_start", "genre").agg(F.sum("count").alias("n")).collect()
    return Counter({(r.window_start, r.genre): r.n for r in rows})


def _whole(df) -> Counter:
    return Counter({(r.window_start, r.genre): r["count"] for r in df.collect()})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_play_partials_sum_to_window_counts(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    whole = _whole(play_jobs.window_genre_counts_job(spark, tables_dir))
    assert _summed(play_jobs.batch_partial_counts(spark, tables_dir)) == whole
    assert _summed(play_jobs.batch_partial_counts(spark, tables_dir, batch_size=7)) == whole
    assert _summed(play_jobs.file_batch_partial_counts(spark, tables_dir)) == whole


def test_hourly_counts_are_sums_of_minutes(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    minutes = play_jobs.window_genre_counts_job(spark, tables_dir)
    hours = minutes.groupBy(F.concat(F.substring("window_start", 1, 14), F.lit("00:00")).alias("window_start"), "genre").agg(
        F.sum("count").alias("count")
    )
    assert _whole(hours) == _whole(play_jobs.hourly_genre_counts(spark, tables_dir))


def test_topic_partials_sum_to_window_counts(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    events = messages.timed_events(messages.decode_messages(tables.play_messages(spark, tables_dir)))
    whole = _whole(window_genre_counts(events))
    assert _summed(topic_jobs.topic_batch_partial_counts(spark, tables_dir)) == whole
    assert _summed(topic_jobs.stream_batch_partial_counts(spark, tables_dir)) == whole
    assert _summed(topic_jobs.demo_batch_partial_counts(spark, tables_dir)) == whole
    counts = topic_jobs.stream_batch_partial_counts(spark, tables_dir).agg(F.max("count")).first()[0]
    assert counts <= 10


def test_kafka_rows_take_the_archive_shape(spark):
    # A made-up row shaped like Spark's Kafka source output.
    raw = spark.createDataFrame(
        [(b"k", b'{"genre": "pop"}', "music-plays", 3, 42, dt.datetime(2026, 3, 2), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    shaped = topic.from_kafka_columns(raw)
    assert shaped.columns == ["kafka_partition", "msg_offset", "topic", "broker_ts", "msg_key", "value"]
    assert messages.decode_messages(shaped).first().genre == "pop"


def test_event_messages_are_unkeyed_utf8_json(spark):
    events = spark.createDataFrame([("u1", "t1", "é", None)], "user_id string, track_id string, genre string, timestamp string")
    row = topic.event_messages(events, "music-plays").first()
    assert row.topic == "music-plays" and row.key is None
    assert bytes(row.value).decode("utf-8") == '{"user_id":"u1","track_id":"t1","genre":"é","timestamp":null}'
