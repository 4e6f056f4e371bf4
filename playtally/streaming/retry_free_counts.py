"""Windowed counts of a live topic in which messages that the producer sent again count once.

A message is a retry when one with the same payload arrived at most ``delay`` before it, on any
partition, that one a retry or not. Each micro-batch notes when its payloads arrived
(``arrivals/batch_id=<n>``) and is compared with the notes of earlier batches around its own time, so
retries are recognised across batches and restarts. Notes older than the delay and the topic's disorder
are not read again and may be removed.

Messages of other partitions may arrive out of order. A batch therefore writes by how much it changes
the counts: a message that fills the gap between two counted copies makes the later one a retry and
adds -1. Equal payloads have the same genre and window, so readers of the results log just sum, as ever.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally import fs
from playtally.operators.messages import decode_messages, timed_events
from playtally.operators.window_counts import window_bounds
from playtally.schema import DEFAULT_WINDOW
from playtally.sources import results_log
from playtally.sources.tables import spread_scan

# Four tries of a producer that waits five seconds for each.
RETRY_SECONDS = 20
_ARRIVALS = "payload binary, broker_ts timestamp, kafka_partition int, msg_offset bigint, genre string, event_time timestamp"


def count_changes(arrivals: DataFrame, delay_seconds: int, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Change of the counts per window and genre that the rows marked ``new`` bring about."""
    by_payload = Window.partitionBy("payload").orderBy("broker_ts", "kafka_partition", "msg_offset")

    def counts(earlier: Column) -> Column:
        close = F.unix_micros("broker_ts") - F.unix_micros(earlier) <= delay_seconds * 1_000_000
        return F.when(close, 0).otherwise(1)

    last_known = F.last(F.when(~F.col("new"), F.col("broker_ts")), ignorenulls=True).over(by_payload.rowsBetween(Window.unboundedPreceding, -1))
    now, before = counts(F.lag("broker_ts").over(by_payload)), F.when(F.col("new"), 0).otherwise(counts(last_known))
    changed = arrivals.withColumn("change", now - before).where("change <> 0")
    totals = changed.groupBy(F.window("event_time", window).alias("window"), "genre").agg(F.sum("change").alias("count"))
    return totals.where(F.col("count") != 0).select(*window_bounds(F.col("window")), "genre", "count")


class RetryFreeCountWriter:
    """``foreachBatch`` function that appends a batch's count changes to the results log."""

    def __init__(self, folder: str, delay_seconds: int = RETRY_SECONDS, window: str = DEFAULT_WINDOW):
        self.notes, self.log_dir = f"{folder.rstrip('/')}/arrivals", f"{folder.rstrip('/')}/results"
        self.delay_seconds, self.window = delay_seconds, window

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"{self.notes}/batch_id={int(batch_id)}"
        events = timed_events(decode_messages(spread_scan(batch), ("broker_ts", "kafka_partition", "msg_offset", "value"))).where("event_time is not null")
        arrived = events.select(F.unhex(F.md5("value")).alias("payload"), "broker_ts", "kafka_partition", "msg_offset", "genre", "event_time")
        arrived.write.mode("overwrite").parquet(own)
        new = spark.read.schema(_ARRIVALS).parquet(own)
        first, last = new.select(F.unix_micros("broker_ts").alias("at")).agg(F.min("at"), F.max("at")).first()
        if first is None:
            return
        delay = self.delay_seconds * 1_000_000
        near = F.col("broker_ts").between(F.timestamp_micros(F.lit(first - delay)), F.timestamp_micros(F.lit(last + delay)))
        known = spark.read.schema(f"{_ARRIVALS}, batch_id bigint").parquet(self.notes).where((F.col("batch_id") < batch_id) & near)
        both = new.withColumn("new", F.lit(True)).unionByName(known.drop("batch_id").withColumn("new", F.lit(False)))
        results_log.write_batch(count_changes(both, self.delay_seconds, self.window), self.log_dir, batch_id)


def count_without_retries(source: DataFrame, folder: str, delay_seconds: int = RETRY_SECONDS, window: str = DEFAULT_WINDOW) -> None:
    """Count everything that the streaming ``source`` of topic messages holds now, then stop.

    A later call with the same folder continues where this one ended.
    """
    spark = source.sparkSession
    if not fs.has_data_files(spark, f"{folder}/checkpoint/offsets") and fs.has_data_files(spark, f"{folder}/results"):
        raise RuntimeError(f"{folder} holds results of a stream whose checkpoint is gone; batch ids would restart at 0 and replace them")
    writer = source.writeStream.foreachBatch(RetryFreeCountWriter(folder, delay_seconds, window))
    query = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
