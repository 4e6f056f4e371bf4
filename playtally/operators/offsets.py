"""Consumer positions: where a restart begins in each topic partition.

The restart position of a partition is the ``next_offset`` of its latest commit by
``committed_at`` (ties to the larger ``commit_id``); an operator reset counts like any
commit. A partition without a commit starts at its earliest offset.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.joins import broadcast_if_small

PARTITION_KEYS = ("topic", "kafka_partition")


def restart_positions(commits: DataFrame) -> DataFrame:
    """``topic, kafka_partition, restart_offset`` per committed partition."""
    return commits.groupBy(*PARTITION_KEYS).agg(
        F.max_by("next_offset", F.struct("committed_at", "commit_id")).alias("restart_offset")
    )


def collect_positions(commits: DataFrame) -> list[tuple[str, int, int]]:
    """``(topic, partition, restart offset)`` of every committed partition, in order; a topic
    has at most some thousands of partitions."""
    known = restart_positions(commits).dropna()
    return sorted((row["topic"], row["kafka_partition"], row["restart_offset"]) for row in known.collect())


def messages_from_positions(messages: DataFrame, positions: list[tuple[str, int, int]]) -> DataFrame:
    """Messages at or after their partition's position; partitions without one are kept whole.

    The condition is made of plain comparisons, which Spark hands to the scan, so files and row
    groups that are already processed are not read.
    """
    if not positions:
        return messages
    topic, partition, offset = F.col("topic"), F.col("kafka_partition"), F.col("msg_offset")
    known = [(topic == t) & (partition == p) for t, p, _ in positions]
    pending = [here & (offset >= start) for here, (_, _, start) in zip(known, positions, strict=True)]
    elsewhere = topic.isNull() | partition.isNull() | ~reduce(or_, known)
    return messages.where(reduce(or_, pending) | elsewhere)


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per partition present in ``messages``: ``restart_offset``, ``end_offset`` (one past
    the largest offset) and ``pending`` (messages at or after the restart position)."""
    positions = broadcast_if_small(restart_positions(commits))
    joined = messages.select(*PARTITION_KEYS, "msg_offset").join(positions, list(PARTITION_KEYS), "left")
    waiting = F.col("restart_offset").isNull() | (F.col("msg_offset") >= F.col("restart_offset"))
    per_partition = joined.groupBy(*PARTITION_KEYS).agg(
        F.first("restart_offset", ignorenulls=True).alias("_committed"),
        F.min("msg_offset").alias("_first"),
        (F.max("msg_offset") + 1).alias("end_offset"),
        F.count_if(waiting).alias("pending"),
    )
    return per_partition.select(
        "kafka_partition",
        F.coalesce(F.col("_committed"), F.col("_first")).alias("restart_offset"),
        "end_offset",
        "pending",
    )


def with_offset_batch(messages: DataFrame, batch_size: int = 10) -> DataFrame:
    """Add ``batch_no = (msg_offset - the partition's smallest offset) div batch_size``.

    The per-partition minimum is a small aggregate joined back by broadcast when a count
    proves it small, so the hot partition's rows never gather in one task.
    """
    firsts = broadcast_if_small(messages.groupBy(*PARTITION_KEYS).agg(F.min("msg_offset").alias("_first")))
    return (
        messages.join(firsts, list(PARTITION_KEYS))
        .withColumn("batch_no", F.floor((F.col("msg_offset") - F.col("_first")) / F.lit(batch_size)).cast("bigint"))
        .drop("_first")
    )
