"""What listeners do: sessions, top tracks, daily audiences and daily genre trends.

Events carry ``user_id, track_id, genre`` as exact text and ``event_time``; those without a
time are left out. Every operator first reduces events to sums per small key, map-side, so
a listener or genre with a large share of all plays is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.event_time import parse_window_bound
from playtally.operators.joins import broadcast_if_small
from playtally.operators.ordering import genre_order

DEFAULT_GAP_SECONDS = 30 * 60
# A session with more tracks is split when its pairs are made.
TRACKS_PER_TASK = 1_000


def _slot(gap_seconds: int) -> Column:
    """Epoch-aligned slot as long as the gap that ``event_time`` falls in."""
    if gap_seconds <= 0:
        raise ValueError("gap_seconds must be positive")
    micros, gap = F.unix_micros("event_time"), F.lit(int(gap_seconds) * 1_000_000)
    return micros - F.pmod(micros, gap)


def _session_slots(events: DataFrame, gap_seconds: int) -> DataFrame:
    """``user_id, slot, first, last, plays, session``: a listener's plays per slot, and a number for each session.

    Two events in one slot are always closer than the gap, so a slot's events belong together.
    Events are reduced to one row per listener and slot, and only these rows are put in order.
    """
    slots = (
        events.where(F.col("event_time").isNotNull() & (F.col("user_id") != ""))
        .groupBy("user_id", _slot(gap_seconds).alias("slot"))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("plays"))
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = F.when(pause < int(gap_seconds) * 1_000_000, 0).otherwise(1)
    return slots.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order)).drop("starts")


def listening_sessions(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """``user_id, session_start, session_end, total_plays`` per listening session.

    A session starts with a listener's first event and with each event that comes at least
    ``gap_seconds`` after the one before. Events without a user are left out.
    """
    return (
        _session_slots(events, gap_seconds)
        .groupBy("user_id", "session")
        .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("plays").alias("total_plays"))
        .drop("session")
    )


def session_tracks(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """``user_id, session, track_id, tracks``: each track played in a session, once, and how many
    different ones the session has. Events without a track are left out."""
    played = events.where(F.col("event_time").isNotNull() & (F.col("user_id") != "") & (F.col("track_id") != ""))
    in_slots = played.select("user_id", _slot(gap_seconds).alias("slot"), "track_id").distinct()
    found = in_slots.join(_session_slots(events, gap_seconds).select("user_id", "slot", "session"), ["user_id", "slot"]).select("user_id", "session", "track_id").distinct()
    sizes = found.groupBy("user_id", "session").agg(F.count(F.lit(1)).alias("tracks"))
    return found.join(sizes, ["user_id", "session"])


def track_pairs(played: DataFrame, one_in: int = 1_000) -> DataFrame:
    """``track_a, track_b, sessions``: pairs of tracks found together in at least one in ``one_in`` of the
    sessions with two or more different tracks.

    ``played`` holds ``session_tracks``, stored, as it is read three times. No track of a frequent pair is
    rare itself, so rare tracks go before pairs are made; at most ``one_in`` times a session's mean number
    of tracks stay. Sessions with very many tracks are dealt over several tasks.
    """
    several = played.where("tracks > 1")
    least = several.select("user_id", "session").distinct().count() / one_in
    frequent = several.groupBy("track_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("track_id")
    kept = several.join(broadcast_if_small(frequent), "track_id").withColumn("parts", F.ceil(F.col("tracks") / TRACKS_PER_TASK))
    keys = ["user_id", "session", "part"]
    one = kept.select("user_id", "session", F.pmod(F.hash("track_id"), F.col("parts")).alias("part"), F.col("track_id").alias("track_a"))
    other = kept.select("user_id", "session", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), F.col("track_id").alias("track_b"))
    pairs = one.join(other, keys).where("track_a < track_b").groupBy("track_a", "track_b").agg(F.count(F.lit(1)).alias("sessions"))
    return pairs.where(F.col("sessions") >= least)


def retention(events: DataFrame) -> DataFrame:
    """``first_day, days_since, listeners``: how many of the listeners who first played on a day played
    again so many days later."""
    played = events.where(F.col("event_time").isNotNull() & (F.col("user_id") != "")).select("user_id", F.to_date("event_time").alias("day")).distinct()
    since = played.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    return since.groupBy("first_day", F.date_diff("day", "first_day").alias("days_since")).agg(F.count(F.lit(1)).alias("listeners"))


def top_tracks(events: DataFrame, k: int = 20) -> DataFrame:
    """``genre, rank, track_id, total_plays``: the ``k`` most-played tracks of each genre.

    Ties go by track id in code-point order. Events without a track are left out. Spark keeps
    only each task's best ``k`` tracks of a genre before it brings the genre together.
    """
    plays = (
        events.where(F.col("event_time").isNotNull() & (F.col("track_id") != ""))
        .groupBy("genre", "track_id")
        .agg(F.count(F.lit(1)).alias("total_plays"))
    )
    best_first = Window.partitionBy("genre").orderBy(F.col("total_plays").desc(), "track_id")
    ranked = plays.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("genre", "rank", "track_id", "total_plays")


def daily_audience(events: DataFrame) -> DataFrame:
    """``day, genre, listeners, total_plays`` per UTC day and genre.

    ``listeners`` is the exact number of different users; events without a user count as plays only.
    """
    per_user = (
        events.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"), "genre", F.nullif("user_id", F.lit("")).alias("user"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return per_user.groupBy("day", "genre").agg(F.count("user").alias("listeners"), F.sum("plays").alias("total_plays"))


def daily_trend(log: DataFrame) -> DataFrame:
    """``day, genre, total_plays, rank, previous_plays, previous_rank`` from a results log.

    Genres are ranked within the day of ``window_start``; the previous values are those of the
    calendar day before, NULL when the genre has none there. Rows without a count or a valid
    window start are ignored.
    """
    day = F.to_date(parse_window_bound("window_start"))
    totals = (
        log.select(day.alias("day"), "genre", "count")
        .where(F.col("day").isNotNull() & F.col("count").isNotNull())
        .groupBy("day", "genre")
        .agg(F.sum("count").cast("bigint").alias("total_plays"))
    )
    ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*genre_order())))
    by_day = Window.partitionBy("genre").orderBy("day")
    follows = F.lag("day").over(by_day) == F.date_sub("day", 1)
    return ranked.select(
        "day",
        "genre",
        "total_plays",
        "rank",
        F.when(follows, F.lag("total_plays").over(by_day)).alias("previous_plays"),
        F.when(follows, F.lag("rank").over(by_day)).alias("previous_rank"),
    )
