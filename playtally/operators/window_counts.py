"""Tumbling event-time window counts per genre.

Windows are epoch-aligned and half-open, ``[start, start + length)``. Genre is grouped
as exact text: case, spaces and Unicode form are kept, the empty string and NULL are
separate groups. Rows without an event time join no window. Each hot genre is reduced
map-side by Spark's partial aggregation before the shuffle, so a genre that holds a
large share of all plays does not overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.event_time import format_utc, parse_event_time
from playtally.schema import DEFAULT_WINDOW


def with_event_time(df: DataFrame, text_col: str = "timestamp", out: str = "event_time") -> DataFrame:
    """Add the parsed UTC event time of ``text_col`` as ``out`` (NULL when unparseable)."""
    return df.withColumn(out, parse_event_time(F.col(text_col)))


def window_bounds(window_col: Column) -> list[Column]:
    """``window_start`` and ``window_end`` text of a window struct."""
    return [
        format_utc(window_col.getField("start")).alias("window_start"),
        format_utc(window_col.getField("end")).alias("window_end"),
    ]


def window_genre_counts(
    timed: DataFrame,
    window: str = DEFAULT_WINDOW,
    keys: Sequence[str] = (),
    time_col: str = "event_time",
    genre_col: str = "genre",
) -> DataFrame:
    """Count rows per ``keys``, window and genre.

    Output: ``*keys, window_start, window_end, genre, count`` with one row per group
    that holds at least one timed row.
    """
    grouped = (
        timed.where(F.col(time_col).isNotNull())
        .groupBy(*[F.col(k) for k in keys], F.window(F.col(time_col), window).alias("w"), F.col(genre_col).alias("genre"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return grouped.select(*[F.col(k) for k in keys], *window_bounds(F.col("w")), "genre", "count")


def late_window_counts(
    timed: DataFrame,
    lateness_seconds: int = 60,
    window: str = DEFAULT_WINDOW,
    time_col: str = "event_time",
    arrival_col: str = "broker_ts",
) -> DataFrame:
    """Per window and genre: all plays, and those that arrived at or after window end
    plus ``lateness_seconds``."""
    windowed = timed.where(F.col(time_col).isNotNull()).select(
        F.window(F.col(time_col), window).alias("w"), F.col("genre"), F.col(arrival_col).alias("_arrival")
    )
    grace = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness_seconds))
    late = F.col("_arrival") >= (F.col("w.end") + grace)
    grouped = windowed.groupBy("w", "genre").agg(F.count(F.lit(1)).alias("count"), F.count_if(late).alias("late_count"))
    return grouped.select(*window_bounds(F.col("w")), "genre", "count", "late_count")
