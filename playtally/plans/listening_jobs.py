"""Jobs on what listeners do, over the topic and the dropped files together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import concurrency, listening, recommendations, summaries
from playtally.operators.messages import decode_messages, timed_events
from playtally.operators.window_counts import with_event_time
from playtally.session import pin_utc, work_dir
from playtally.sources import tables


def _all_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable topic messages and plays of dropped files, repeats and late ones included."""
    pin_utc(spark)
    columns = ("user_id", "track_id", "genre", "event_time")
    from_topic = timed_events(decode_messages(tables.payload_messages(spark, tables_dir), ()))
    from_files = with_event_time(tables.plays(spark, tables_dir))
    return from_topic.select(*columns).union(from_files.select(*columns))


def listening_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = listening.DEFAULT_GAP_SECONDS) -> DataFrame:
    """Each listener's sessions: plays with pauses shorter than ``gap_seconds`` between them."""
    return listening.listening_sessions(_all_events(spark, tables_dir), gap_seconds)


def top_tracks_by_genre(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most-played tracks of each genre."""
    return listening.top_tracks(_all_events(spark, tables_dir), k)


def daily_genre_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listeners and plays of each genre per day."""
    return listening.daily_audience(_all_events(spark, tables_dir))


def daily_genre_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's genre ranking in the results log, next to the day before."""
    pin_utc(spark)
    return listening.daily_trend(tables.count_log(spark, tables_dir))


def peak_concurrent_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = listening.DEFAULT_GAP_SECONDS) -> DataFrame:
    """For each hour, how many listening sessions ran at its busiest moment, and when that was."""
    return concurrency.peak_concurrency(listening_sessions(spark, tables_dir, gap_seconds))


def rolling_genre_audience(spark: SparkSession, tables_dir: str, span_days: int = 7, summary_dir: str | None = None) -> DataFrame:
    """Estimate each genre's different listeners over the ``span_days`` days up to each day.

    Daily summaries are written to ``summary_dir``; ``summaries.rolling_audience`` answers further
    spans from there without reading events.
    """
    folder = summary_dir or work_dir(spark, "audience-summaries")
    summaries.audience_summaries(_all_events(spark, tables_dir)).write.parquet(folder)
    return summaries.rolling_audience(spark.read.parquet(folder), span_days)


def tracks_played_together(spark: SparkSession, tables_dir: str, one_in: int = 1_000, gap_seconds: int = listening.DEFAULT_GAP_SECONDS) -> DataFrame:
    """Pairs of tracks that at least one in ``one_in`` listening sessions holds together."""
    folder = work_dir(spark, "session-tracks")
    listening.session_tracks(_all_events(spark, tables_dir), gap_seconds).write.parquet(folder)
    return listening.track_pairs(spark.read.parquet(folder), one_in)


def listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the listeners who first played on a given day came back on each later day."""
    return listening.retention(_all_events(spark, tables_dir))


def recommend_tracks(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Up to ``k`` tracks for each listener that they have not played but people with like taste have."""
    folder = work_dir(spark, "listener-tracks")
    recommendations.listener_tracks(_all_events(spark, tables_dir)).write.parquet(folder)
    played = spark.read.parquet(folder)
    return recommendations.recommend_tracks(played, recommendations.similar_tracks(played), k)
