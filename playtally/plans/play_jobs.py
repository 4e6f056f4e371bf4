"""Jobs over the plays read from dropped files (``plays``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.codec import encode_event
from playtally.functions.event_time import render_iso_time
from playtally.operators import batching, messages
from playtally.operators.totals import play_totals, rank_genres
from playtally.operators.window_counts import window_genre_counts, with_event_time
from playtally.schema import DEFAULT_BATCH_SIZE, DEFAULT_TOPIC, DEFAULT_WINDOW, EVENT_FIELDS
from playtally.session import pin_utc, work_dir
from playtally.sources import event_files, results_log, tables, topic


def _timed_plays(spark: SparkSession, tables_dir: str, all_rows: bool = False) -> DataFrame:
    """Plays with their parsed event time. Unless ``all_rows``, plays without any time
    text are left out first; that filter reaches the Parquet scan."""
    plays = tables.plays(spark, tables_dir)
    if not all_rows:
        plays = plays.where(F.col("timestamp").isNotNull())
    return with_event_time(plays)


def window_genre_counts_job(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Plays per genre in one-minute tumbling event-time windows, bounds as text."""
    pin_utc(spark)
    return window_genre_counts(_timed_plays(spark, tables_dir), window)


def hourly_genre_counts(spark: SparkSession, tables_dir: str, window: str = "60 minutes") -> DataFrame:
    """Plays per genre in tumbling windows of a configurable length (one hour here)."""
    pin_utc(spark)
    return window_genre_counts(_timed_plays(spark, tables_dir), window)


def batch_partial_counts(spark: SparkSession, tables_dir: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Partial counts per arrival batch (``seq`` div ``batch_size``), window and genre."""
    pin_utc(spark)
    timed = batching.with_seq_batch(_timed_plays(spark, tables_dir), batch_size)
    return window_genre_counts(timed, keys=("batch_id",))


def file_batch_partial_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial counts per file batch (one dropped file per batch), window and genre."""
    pin_utc(spark)
    # Every file takes a batch number, even one whose rows have no time.
    return batching.file_batch_counts(_timed_plays(spark, tables_dir, all_rows=True))


def genre_totals_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked timed plays per exact genre, straight from the plays."""
    pin_utc(spark)
    return rank_genres(play_totals(_timed_plays(spark, tables_dir)))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, event_time`` for every play whose event time parses."""
    pin_utc(spark)
    timed = _timed_plays(spark, tables_dir)
    return timed.where(F.col("event_time").isNotNull()).select("seq", "event_time")


def render_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, iso_time``: each timed play's event time in the producer's wire format."""
    pin_utc(spark)
    timed = _timed_plays(spark, tables_dir)
    return timed.where(F.col("event_time").isNotNull()).select("seq", render_iso_time("event_time").alias("iso_time"))


def encode_play_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, value``: each play serialised as a JSON message payload."""
    return tables.plays(spark, tables_dir).select("seq", encode_event().alias("value"))


def event_file_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the plays' four event fields as JSON-lines files and scan them back."""
    folder = work_dir(spark, "event-files")
    event_files.write_event_files(tables.plays(spark, tables_dir), folder)
    return event_files.read_event_files(spark, folder)


def results_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the plays' window counts to a CSV results log and read them back as written."""
    pin_utc(spark)
    log_dir = work_dir(spark, "results-log")
    results_log.write_batch(window_genre_counts(_timed_plays(spark, tables_dir)), log_dir, 0)
    return results_log.read_log(spark, log_dir).select("window_start", "window_end", "genre", "count")


def publish_play_events(spark: SparkSession, tables_dir: str, target_topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Publish every play as an unkeyed JSON message and decode the published messages.

    The messages go to a topic archive folder; ``topic.publish_kafka`` sends the same
    rows to a broker.
    """
    folder = work_dir(spark, "published")
    topic.publish_archive(topic.event_messages(tables.plays(spark, tables_dir), target_topic), folder)
    return messages.decode_messages(topic.read_published(spark, folder), ()).select(*EVENT_FIELDS)


def append_plays_to_topic(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Publish every play to the existing topic ``play_messages`` and read the new messages back.

    New messages take the topic's partitions, offsets and broker times up where they end; the
    existing ones stay unchanged. ``archive_dir`` may be the folder of the ``play_messages`` table
    itself, whose readers then see old and new messages. By default the new messages form a
    ``play_messages`` table in a tables folder of their own. Returns where and when the topic
    stored each play, by ``seq``, with the four fields decoded from the stored message.
    """
    pin_utc(spark)
    folder = archive_dir or f"{work_dir(spark, 'published')}/play_messages.parquet"
    held = tables.play_messages(spark, tables_dir)
    partitions = sorted(r[0] for r in held.select("kafka_partition").distinct().collect())
    new = topic.event_messages(tables.plays(spark, tables_dir), DEFAULT_TOPIC, keep=("seq",))
    receipts = topic.publish_archive(new, folder, partitions or range(topic.ARCHIVE_PARTITIONS), held)
    stored = messages.decode_messages(topic.read_archive(spark, folder), (*messages.MESSAGE_KEYS, "broker_ts"))
    return receipts.join(stored, list(messages.MESSAGE_KEYS)).select("seq", *messages.MESSAGE_KEYS, "broker_ts", *EVENT_FIELDS)
