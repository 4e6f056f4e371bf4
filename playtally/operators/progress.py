"""How far a consumer had come at each of its commits.

Messages are matched to commits along a partition's offsets and broker times, which rise together.
A partition is cut into blocks, so no task orders all messages of a busy one: only blocks in which a
commit falls are put in order, and all blocks before count through their sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.operators.joins import broadcast_if_small
from playtally.operators.offsets import PARTITION_KEYS

BLOCK_OFFSETS = 1_000_000
BLOCK_MICROS = 3600 * 1_000_000


def _before(messages: DataFrame, commits: DataFrame, message_at: Column, commit_at: Column, block_size: int) -> DataFrame:
    """``commit_id, latest, messages``: over the messages of its partition that lie before a commit, the
    latest ``event_time`` and their number."""
    keys = [*PARTITION_KEYS, "block"]
    rows = messages.select(*PARTITION_KEYS, message_at.alias("at"), "event_time").withColumn("block", F.floor(F.col("at") / block_size))
    asked = commits.select(*PARTITION_KEYS, commit_at.alias("at"), "commit_id").withColumn("block", F.floor(F.col("at") / block_size))
    sums = rows.groupBy(*keys).agg(F.max("event_time").alias("event_time"), F.count(F.lit(1)).alias("n"))
    # A block with commits but no message takes part too, to learn what lies before it.
    blocks = sums.unionByName(asked.select(*keys).distinct(), allowMissingColumns=True).groupBy(*keys).agg(F.max("event_time").alias("event_time"), F.sum("n").alias("n"))
    earlier = Window.partitionBy(*PARTITION_KEYS).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*keys, F.max("event_time").over(earlier).alias("block_latest"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("block_n"))
    ordered = rows.join(broadcast_if_small(asked.select(*keys).distinct()), keys, "left_semi").unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy("at", F.asc_nulls_last("commit_id")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = ordered.select(*keys, "commit_id", F.max("event_time").over(so_far).alias("latest"), F.count_if(F.col("commit_id").isNull()).over(so_far).alias("n"))
    return within.where("commit_id is not null").join(carried, keys).select("commit_id", F.greatest("latest", "block_latest").alias("latest"), (F.col("n") + F.col("block_n")).alias("messages"))


def commit_progress(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """``commit_id, kafka_partition, next_offset, committed_at, reached_time, pending`` of every commit.

    ``messages`` has the columns of the topic and the ``event_time`` of usable payloads (otherwise
    NULL). ``reached_time`` is the latest event time before the committed offset; ``pending`` counts the
    messages from there on that were stored by the time of the commit. A commit logged twice counts once.
    """
    commits = commits.dropDuplicates(["commit_id"])
    done = _before(messages, commits, F.col("msg_offset"), F.col("next_offset"), BLOCK_OFFSETS).withColumnRenamed("messages", "done")
    stored = _before(messages, commits, F.unix_micros("broker_ts"), F.unix_micros("committed_at") + 1, BLOCK_MICROS).select("commit_id", F.col("messages").alias("stored"))
    return commits.join(done, "commit_id").join(stored, "commit_id").select(
        "commit_id", "kafka_partition", "next_offset", "committed_at", F.col("latest").alias("reached_time"), F.greatest(F.col("stored") - F.col("done"), F.lit(0)).alias("pending")
    )
