"""Jobs that meet data from earlier runs: folders of part files, logs and tables with rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playtally import __main__ as cli
from playtally.functions.event_time import parse_event_time
from playtally.operators import offsets
from playtally.plans import generator_jobs, log_jobs, play_jobs
from playtally.schema import COUNTS_SCHEMA
from playtally.sources import tables, topic


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_compacting_again_keeps_merged_plays(spark, scratch):
    start = dt.datetime(2026, 3, 2)
    plays = spark.createDataFrame([(i, "pop", start.isoformat()) for i in range(5)], "seq long, genre string, timestamp string")
    bounds = ("2026-03-02 00:00:00", "2026-03-02 00:01:00", "pop")
    log = spark.createDataFrame([(*bounds, 2)], COUNTS_SCHEMA)
    log_jobs.compact_log(spark, log, scratch)
    assert _rows(log_jobs.merge_new_plays(spark, plays, scratch)) == [(*bounds, 7)]
    assert _rows(log_jobs.merge_new_plays(spark, plays, scratch)) == [(*bounds, 7)]
    assert _rows(log_jobs.compact_log(spark, log, scratch)) == [(*bounds, 7)]
    more = plays.union(spark.createDataFrame([(9, "pop", start.isoformat())], plays.schema))
    assert _rows(log_jobs.merge_new_plays(spark, more, scratch)) == [(*bounds, 8)]


def test_default_stream_command_sets_no_limits(monkeypatch):
    asked = {}
    monkeypatch.setattr(topic, "stream_kafka", lambda *a, **k: asked.update(k))
    monkeypatch.setattr(topic, "stream_archive", lambda *a, **k: asked.update(k))
    for command in (["stream"], ["stream", "--archive", "x"]):
        cli._source(None, cli._parser().parse_args(command))
    assert asked == {"extra_options": None, "max_files_per_trigger": None}


def test_event_time_with_a_final_line_break_is_none(spark):
    texts = spark.createDataFrame([("2026-03-02\n",), ("2026-03-02T10:00:00\n",), ("2026-03-02",)], "t string")
    assert [r[0] is None for r in texts.select(parse_event_time("t")).collect()] == [True, True, False]


def test_published_messages_have_dense_offsets_and_lag(spark, data_dir, scratch):
    made = generator_jobs.produce_play_events(spark, f"{data_dir}/sf0.001", scratch)
    first = topic.read_archive(spark, scratch)
    assert _rows(first.select("topic", "value")) == _rows(made.select("topic", F.encode("value", "UTF-8")))
    generator_jobs.produce_play_events(spark, f"{data_dir}/sf0.001", scratch)
    both = topic.read_archive(spark, scratch)
    spans = both.groupBy("topic", "kafka_partition").agg(F.count("*"), F.countDistinct("msg_offset"), F.max("msg_offset") + 1, F.min("msg_offset")).collect()
    assert all(r[2] == r[3] == r[4] and r[5] == 0 for r in spans)
    none = spark.createDataFrame([], "commit_id long, topic string, kafka_partition int, next_offset long, committed_at timestamp, run_id string")
    assert offsets.consumer_lag(both, none).agg(F.sum("pending")).first()[0] == 2 * made.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_appended_plays_continue_the_topic(spark, data_dir, scratch, folder):
    tables_dir = f"{data_dir}/{folder}"
    added = play_jobs.append_plays_to_topic(spark, tables_dir, scratch)
    fields = ["seq", "user_id", "track_id", "genre", "timestamp"]
    assert _rows(added.select(*fields)) == _rows(tables.plays(spark, tables_dir).select(*fields))
    old = tables.play_messages(spark, tables_dir).groupBy("kafka_partition").agg(F.max("msg_offset").alias("end"), F.max("broker_ts").alias("latest"))
    new = added.groupBy("kafka_partition").agg(
        F.count("*").alias("n"), F.countDistinct("msg_offset").alias("distinct"), F.min("msg_offset").alias("low"), F.max("msg_offset").alias("high"), F.min("broker_ts").alias("first")
    )
    joined = new.join(old, "kafka_partition", "left").collect()
    assert all(r["low"] == r["end"] + 1 and r["n"] == r["distinct"] == r["high"] - r["end"] and r["first"] >= r["latest"] for r in joined)
