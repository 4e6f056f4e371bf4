"""Tracks that a listener may like, learned from which tracks the same people play."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.operators.listening import track_pairs

# Likeness is held in millionths, so that sums are the same in any order.
LIKENESS_UNIT = 1_000_000
# Tracks of listeners, in rows, that one task finds recommendations for; each may bring 50 candidates.
PLAYED_PER_TASK = 20_000


def listener_tracks(events: DataFrame) -> DataFrame:
    """``user_id, session, track_id, tracks``: each track of a listener, once, and how many they have.

    A listener's whole history counts as one session, as ``track_pairs`` wants it. Events without a
    user, track or time are left out.
    """
    played = events.where(F.col("event_time").isNotNull() & (F.col("user_id") != "") & (F.col("track_id") != ""))
    found = played.select("user_id", "track_id").distinct()
    sizes = found.groupBy("user_id").agg(F.count(F.lit(1)).alias("tracks"))
    return found.join(sizes, "user_id").select("user_id", F.lit(0).alias("session"), "track_id", "tracks")


def similar_tracks(played: DataFrame, neighbours: int = 50, one_in: int = 1_000) -> DataFrame:
    """``track_id, similar, likeness``: the ``neighbours`` tracks whose listeners are most alike.

    Likeness is the cosine between the two tracks' listeners: shared ones by the root of the product
    of both numbers. Pairs that fewer than one in ``one_in`` listeners share prove nothing and are left out.
    """
    pairs = track_pairs(played, one_in)
    sizes = played.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    first = sizes.select(F.col("track_id").alias("track_a"), F.col("n").alias("n_a"))
    second = sizes.select(F.col("track_id").alias("track_b"), F.col("n").alias("n_b"))
    cosine = F.col("sessions") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))
    alike = pairs.join(first, "track_a").join(second, "track_b").withColumn("likeness", F.floor(cosine * LIKENESS_UNIT))
    ways = F.array(*[F.struct(F.col(a).alias("track_id"), F.col(b).alias("similar")) for a, b in (("track_a", "track_b"), ("track_b", "track_a"))])
    both = alike.select(F.explode(ways).alias("way"), "likeness").select("way.*", "likeness")
    nearest = Window.partitionBy("track_id").orderBy(F.col("likeness").desc(), "similar")
    return both.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= neighbours).drop("place")


def recommend_tracks(played: DataFrame, similar: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, track_id, score``: up to ``k`` tracks for each listener that they have not played.

    A track's score is the sum of its likeness to the listener's own tracks. Where these lead to fewer
    than ``k``, the most widely played tracks follow, with score 0; the ``2 * k`` first of them are
    considered. Ties go by track id. ``played`` holds ``listener_tracks``, stored, as it is read several times.

    Listeners are dealt over as many tasks as their tracks need, so the memory of a task does not grow with the table.
    """
    tasks = max(played.sparkSession.sparkContext.defaultParallelism, -(-played.count() // PLAYED_PER_TASK))
    widely = played.groupBy("track_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "track_id").limit(2 * k)
    chart = F.lit([row.track_id for row in widely.collect()]).cast("array<string>")
    new, own = F.lit(False).alias("own"), F.lit(True).alias("own")
    learned = played.join(similar, "track_id").select("user_id", F.col("similar").alias("track_id"), "likeness", F.lit(None).cast("int").alias("place"), new)
    charted = played.select("user_id").distinct().select("user_id", F.posexplode(chart).alias("place", "track_id"))
    charted = charted.select("user_id", "track_id", F.lit(0).cast("bigint").alias("likeness"), "place", new)
    known = played.select("user_id", "track_id", F.lit(0).cast("bigint").alias("likeness"), F.lit(None).cast("int").alias("place"), own)
    scored = (
        learned.union(charted)
        .union(known)
        .repartition(tasks, "user_id")
        .groupBy("user_id", "track_id")
        .agg(F.sum("likeness").alias("score"), F.min("place").alias("place"), F.bool_or("own").alias("own"))
        .where("NOT own")
    )
    # Only tracks without a score are put in the order of the chart.
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.when(F.col("score") == 0, F.col("place")), "track_id")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "track_id", (F.col("score") / LIKENESS_UNIT).alias("score"))
