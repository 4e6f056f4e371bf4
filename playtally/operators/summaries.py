"""Small mergeable summaries of plays, stored once and asked many times.

Audiences are theta sketches of the listeners of a genre and day; the union of any days' sketches
estimates how many different listeners these days had. Delays are KLL sketches of a genre and day;
merged, they give quantiles. Both are exact for groups smaller than the sketch and built map-side, so a
large genre sends one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 hashes: a standard error of 0.8 %.
AUDIENCE_BITS = 14
# A rank error of about 0.0004.
DELAY_ITEMS = 16_384


def audience_summaries(events: DataFrame) -> DataFrame:
    """``day, genre, listeners``: a sketch of the different users; events without a time or user are left out."""
    known = events.where(F.col("event_time").isNotNull() & (F.col("user_id") != ""))
    return known.groupBy(F.to_date("event_time").alias("day"), "genre").agg(F.theta_sketch_agg("user_id", AUDIENCE_BITS).alias("listeners"))


def rolling_audience(summaries: DataFrame, span_days: int = 7) -> DataFrame:
    """``day, genre, listeners``: for each summary's day, the number of different listeners in the
    ``span_days`` days that end with it."""
    ahead = summaries.select("genre", "listeners", "day", F.explode(F.sequence(F.lit(0), F.lit(span_days - 1))).alias("ahead"))
    spans = ahead.groupBy(F.date_add("day", F.col("ahead")).alias("day"), "genre").agg(F.theta_union_agg("listeners", AUDIENCE_BITS).alias("all"), F.min("ahead").alias("nearest"))
    return spans.where("nearest = 0").select("day", "genre", F.theta_sketch_estimate("all").cast("bigint").alias("listeners"))


def delay_summaries(events: DataFrame) -> DataFrame:
    """``day, genre, delays, total_plays, max_delay``: a sketch of the seconds from event to broker, per broker day."""
    seconds = (F.unix_micros("broker_ts") - F.unix_micros("event_time")) / 1_000_000
    timed = events.where(F.col("event_time").isNotNull()).select(F.to_date("broker_ts").alias("day"), "genre", seconds.alias("delay"))
    return timed.groupBy("day", "genre").agg(F.kll_sketch_agg_double("delay", DELAY_ITEMS).alias("delays"), F.count(F.lit(1)).alias("total_plays"), F.max("delay").alias("max_delay"))


def delay_quantiles(summaries: DataFrame) -> DataFrame:
    """``genre, total_plays, p50, p90, p99, max_delay`` over the days of ``summaries``."""
    merged = summaries.groupBy("genre").agg(F.kll_merge_agg_double("delays", DELAY_ITEMS).alias("all"), F.sum("total_plays").alias("total_plays"), F.max("max_delay").alias("max_delay"))
    quantiles = [F.kll_sketch_get_quantile_double("all", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))]
    return merged.select("genre", "total_plays", *quantiles, "max_delay")
