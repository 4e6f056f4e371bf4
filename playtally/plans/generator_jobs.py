"""Jobs over synthetic-traffic requests (``gen_requests``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators.messages import MESSAGE_KEYS
from playtally.operators.synthetic import synthetic_plays
from playtally.operators.window_counts import window_genre_counts
from playtally.schema import EVENT_FIELDS
from playtally.session import pin_utc, work_dir
from playtally.sources import results_log, tables, topic


def synthetic_plays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The play table each traffic request describes."""
    pin_utc(spark)
    plays = synthetic_plays(tables.gen_requests(spark, tables_dir))
    return plays.select("request_id", "seq", *EVENT_FIELDS)


def produce_play_events(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Generate each request's plays and publish them as unkeyed JSON messages to the
    request's topic (a topic archive folder; ``topic.publish_kafka`` for a broker).
    Returns ``request_id, seq, topic, value`` of the published messages, as stored."""
    pin_utc(spark)
    plays = synthetic_plays(tables.gen_requests(spark, tables_dir))
    folder = archive_dir or work_dir(spark, "topic-archive")
    receipts = topic.publish_archive(topic.event_messages(plays, keep=("request_id", "seq")), folder)
    stored = topic.read_archive(spark, folder).join(receipts, ["topic", *MESSAGE_KEYS])
    return stored.select("request_id", "seq", "topic", F.decode("value", "UTF-8").alias("value"))


def demo_produce_and_count(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Produce each request's plays and count them per request, window and genre in one
    run, appending the partial counts to a CSV results log."""
    pin_utc(spark)
    plays = synthetic_plays(tables.gen_requests(spark, tables_dir))
    counts = window_genre_counts(plays, keys=("request_id",)).checkpoint(eager=True)
    target = log_dir or work_dir(spark, "results-log")
    results_log.write_log(counts.withColumn("batch_id", F.col("request_id")), target)
    return counts
