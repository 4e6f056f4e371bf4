"""The play topic: Kafka, or an archive folder of its messages as Parquet files.

Both give the columns ``kafka_partition, msg_offset, topic, broker_ts, msg_key, value``.
Only ``value`` carries the event; the others say where and when the broker stored it.
An archive folder (for example, a topic dumped to object storage by a connector) can be
read once as a table or as a stream that picks up new files.

Kafka needs the ``spark-sql-kafka`` connector on the classpath; publishing uses three
retries and a five-second request timeout.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import fs
from playtally.functions.codec import encode_event
from playtally.operators.ordering import with_position
from playtally.schema import TOPIC_MESSAGE_SCHEMA

# Partitions of a topic that is published to an archive folder.
ARCHIVE_PARTITIONS = 4
KAFKA_PRODUCER_OPTIONS = {"kafka.retries": "3", "kafka.request.timeout.ms": "5000"}


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived message, as a table."""
    return spark.read.schema(TOPIC_MESSAGE_SCHEMA).parquet(path)


def stream_archive(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Archived messages as a stream; files are taken in modification-time order.

    Without a limit, one batch takes all files there are; ``max_bytes_per_trigger`` cuts a
    large backfill into several batches.
    """
    reader = spark.readStream.schema(TOPIC_MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.parquet(folder)


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Messages of ``topic`` from the earliest offset, shaped like the archive.

    Spark's default ``failOnDataLoss=true`` is kept: if retention deleted messages the
    checkpoint still expects, the stream fails instead of silently counting fewer plays.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    for key, val in (extra_options or {}).items():
        reader = reader.option(key, val)
    return from_kafka_columns(reader.load())


def from_kafka_columns(raw: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the archive's."""
    return raw.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("topic"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )


def event_messages(events: DataFrame, topic: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Unkeyed messages whose value is the UTF-8 JSON of each event row.

    ``events`` holds the four event columns; when ``topic`` is None it must also hold a
    ``topic`` column naming each message's topic. ``keep`` columns follow the message's own.
    """
    topic_col = F.lit(topic) if topic is not None else F.col("topic")
    return events.select(
        topic_col.alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(encode_event(), "UTF-8").alias("value"),
        *keep,
    )


def publish_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Publish ``topic, key, value`` rows to Kafka."""
    (
        messages.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .options(**KAFKA_PRODUCER_OPTIONS)
        .save()
    )


def publish_kafka_stream(messages: DataFrame, bootstrap_servers: str, checkpoint_dir: str):
    """Continuously publish a streaming DataFrame of ``topic, key, value`` rows to Kafka;
    returns the StreamingQuery."""
    return (
        messages.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .options(**KAFKA_PRODUCER_OPTIONS)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def publish_archive(
    messages: DataFrame, folder: str, partitions: Sequence[int] = range(ARCHIVE_PARTITIONS), held: DataFrame | None = None
) -> DataFrame:
    """Append ``topic, key, value`` rows to an archive folder, as further part files of one table.

    Each message goes to one of ``partitions`` and gets the next dense offset there and the time
    of publishing, as a broker would give it, so consumers of the archive can order, resume and
    measure lag. Positions and times continue those in the folder and in ``held``, messages of
    the same topics that are stored elsewhere. One publisher at a time is assumed.

    Returns a receipt per message: its ``topic``, ``kafka_partition`` and ``msg_offset``, with any
    further columns that ``messages`` has.
    """
    spark, keys = messages.sparkSession, ["topic", "kafka_partition"]
    others = [c for c in messages.columns if c not in ("topic", "key", "value")]
    place = F.pmod(F.xxhash64("value"), F.lit(len(partitions))).cast("int") + 1
    dealt = messages.withColumn("_arrival", F.monotonically_increasing_id()).withColumn(
        "kafka_partition", F.element_at(F.array(*[F.lit(int(p)) for p in partitions]), place)
    )
    placed = with_position(dealt, [F.col("topic"), F.col("kafka_partition"), F.col("_arrival")], "_position")
    stored = [df.select(*keys, "msg_offset", "broker_ts") for df in (held,) if df is not None]
    if fs.has_data_files(spark, folder):
        stored.append(read_archive(spark, folder).select(*keys, "msg_offset", "broker_ts"))
    ends = reduce(DataFrame.union, stored, spark.createDataFrame([], "topic string, kafka_partition int, msg_offset bigint, broker_ts timestamp"))
    ends = ends.groupBy(*keys).agg((F.max("msg_offset") + 1).alias("_next"), F.max("broker_ts").alias("_latest"))
    # One row per topic partition, fixed before the folder changes.
    firsts = placed.groupBy(*keys).agg(F.min("_position").alias("_first")).join(ends, keys, "left").checkpoint(eager=True)
    offset = F.col("_position") - F.col("_first") + F.coalesce("_next", F.lit(0))
    located = placed.join(firsts, keys).withColumn("msg_offset", offset.cast("bigint"))
    (
        located.withColumn("broker_ts", F.greatest(F.current_timestamp(), "_latest"))
        .withColumnRenamed("key", "msg_key")
        .select(*TOPIC_MESSAGE_SCHEMA.names)
        .write.mode("append")
        .parquet(folder)
    )
    return located.select(*keys, "msg_offset", *others)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Messages appended by ``publish_archive``: ``topic, key, value``."""
    return read_archive(spark, folder).select("topic", F.col("msg_key").alias("key"), "value")
