"""Landing the topic as a typed play table that later analyses read instead of raw messages.

One stream decodes each message once and lands all of them in one folder, split into usable and
unusable messages and by event day, so a late event joins the day it belongs to. Messages that
cannot be decoded keep their raw bytes. Rows are dealt by day before they are written, so a batch
writes at most ``FILES_PER_DAY`` files for a day however many tasks it has. Spark's file sink
records which files each finished batch wrote: a stop, restart or retried batch neither loses nor
repeats a row. Read the folder with Spark, which honours that record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import fs
from playtally.functions.event_time import parse_event_time
from playtally.operators.messages import decode_messages

FILES_PER_DAY = 16
LANDED_COLUMNS = (
    "kafka_partition int, msg_offset bigint, user_id string, track_id string, genre string, event_time timestamp, "
    "topic string, broker_ts timestamp, msg_key binary, value binary, usable boolean, event_date date"
)


def land_events(source: DataFrame, folder: str) -> None:
    """Land everything that the streaming ``source`` holds now under ``folder``, then stop.

    A later call with the same folder continues where this one ended.
    """
    raw = ("topic", "broker_ts", "msg_key", "value")
    decoded = decode_messages(source, ("kafka_partition", "msg_offset", *raw)).withColumn("event_time", parse_event_time("timestamp"))
    landed = decoded.select(
        "kafka_partition",
        "msg_offset",
        "user_id",
        "track_id",
        "genre",
        "event_time",
        *[F.when(F.col("corrupt"), F.col(c)).alias(c) for c in raw],
        (~F.col("corrupt")).alias("usable"),
        F.to_date("event_time").alias("event_date"),
    )
    query = (
        landed.repartition("usable", "event_date", F.pmod("msg_offset", F.lit(FILES_PER_DAY)))
        .writeStream.format("parquet")
        .partitionBy("usable", "event_date")
        .option("path", f"{folder}/messages")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _read(spark: SparkSession, folder: str) -> DataFrame:
    if not fs.has_data_files(spark, f"{folder}/messages"):
        return spark.createDataFrame([], LANDED_COLUMNS)
    return spark.read.schema(LANDED_COLUMNS).parquet(f"{folder}/messages")


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """The play table; empty when nothing has landed yet."""
    return _read(spark, folder).where("usable").select("kafka_partition", "msg_offset", "user_id", "track_id", "genre", "event_time", "event_date")


def read_unusable(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that could not be decoded, as they were in the topic."""
    return _read(spark, folder).where("not usable").select("kafka_partition", "msg_offset", "topic", "broker_ts", "msg_key", "value")
