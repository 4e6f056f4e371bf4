"""How many sessions run at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sessions are cut at these borders and each range is swept on its own; it must divide an hour.
RANGE_SECONDS = 300


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """``hour_start, peak_sessions, peak_time`` of each UTC hour in which a session runs.

    A session runs from ``session_start`` to ``session_end``, both included. ``peak_time`` is the first
    instant with the hour's largest number of running sessions.
    """
    width = RANGE_SECONDS * 1_000_000
    times = sessions.select(F.unix_micros("session_start").alias("first"), F.unix_micros("session_end").alias("last"))
    ranges = times.select("*", F.explode(F.sequence(F.floor(F.col("first") / width), F.floor(F.col("last") / width))).alias("range"))
    # One more at the start of a piece, one less just after its end; what lasts longer is another piece.
    steps = F.array(F.struct(F.greatest("first", F.col("range") * width).alias("at"), F.lit(1).alias("step")), F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("step")))
    changes = ranges.select("range", F.inline(steps)).where(F.col("at") < (F.col("range") + 1) * width)
    summed = changes.groupBy("range", "at").agg(F.sum("step").alias("step"))
    running = summed.withColumn("running", F.sum("step").over(Window.partitionBy("range").orderBy("at")))
    hour = F.timestamp_micros((F.floor(F.col("range") * RANGE_SECONDS / 3600) * 3600 * 1_000_000).cast("long"))
    peaks = running.groupBy(hour.alias("hour_start")).agg(F.max(F.struct("running", (-F.col("at")).alias("before"))).alias("peak"))
    return peaks.where("peak.running > 0").select("hour_start", F.col("peak.running").alias("peak_sessions"), F.timestamp_micros(-F.col("peak.before")).alias("peak_time"))
