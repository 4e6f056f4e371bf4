"""Jobs over the play topic's archived messages (``play_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.event_time import parse_event_time
from playtally.operators import batching, messages, offsets, progress, summaries
from playtally.operators.totals import genre_totals, rank_genres
from playtally.operators.window_counts import late_window_counts, window_genre_counts
from playtally.schema import DEFAULT_BATCH_SIZE, DEFAULT_FLUSH_SECONDS
from playtally.session import pin_utc, work_dir
from playtally.sources import results_log, tables


def _events(spark: SparkSession, tables_dir: str, keep=messages.MESSAGE_KEYS) -> DataFrame:
    return messages.timed_events(messages.decode_messages(tables.payload_messages(spark, tables_dir), keep))


def decode_play_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's four event fields, and whether its payload is unusable."""
    return messages.decode_messages(tables.payload_messages(spark, tables_dir))


def corrupt_message_quarantine(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write every message with an unusable payload, raw bytes unchanged, to a quarantine
    table and return that table."""
    target = quarantine_dir or work_dir(spark, "quarantine")
    bad = messages.unusable_messages(tables.payload_messages(spark, tables_dir))
    bad.select("kafka_partition", "msg_offset", "broker_ts", "value").write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def unusable_message_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and undecodable messages per partition and broker hour (UTC), to watch the
    producers' health."""
    pin_utc(spark)
    return messages.unusable_summary(tables.payload_messages(spark, tables_dir))


def untimed_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable messages that no window counts: their event time is missing or unparseable."""
    pin_utc(spark)
    return messages.untimed_messages(tables.payload_messages(spark, tables_dir))


def repeated_payload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message whose exact payload arrived earlier (a producer retry), with the first
    arrival's partition and offset; such repeats are counted as plays like any message."""
    return messages.repeated_payloads(tables.play_messages(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str, lateness_seconds: int = 60) -> DataFrame:
    """Per window and genre: all plays, and those stored by the broker at least one window
    length (``lateness_seconds``) after their window closed."""
    pin_utc(spark)
    events = _events(spark, tables_dir, ("broker_ts",))
    return late_window_counts(events, lateness_seconds)


def topic_batch_partial_counts(spark: SparkSession, tables_dir: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Partial counts per partition, batch of ``batch_size`` offsets, window and genre."""
    pin_utc(spark)
    numbered = offsets.with_offset_batch(tables.payload_messages(spark, tables_dir), batch_size)
    events = messages.timed_events(messages.decode_messages(numbered, ("kafka_partition", "batch_no")))
    return window_genre_counts(events, keys=("kafka_partition", "batch_no"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: where a restart begins, the end offset, and messages still waiting."""
    return offsets.consumer_lag(tables.play_messages(spark, tables_dir), tables.committed_offsets(spark, tables_dir))


def resume_after_stop(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Window counts of the messages at or after each partition's last committed position,
    appended to a CSV results log; returns the counts. A rerun from the same positions
    replaces its own rows; all others stay."""
    pin_utc(spark)
    positions = offsets.collect_positions(tables.committed_offsets(spark, tables_dir))
    pending = offsets.messages_from_positions(tables.payload_messages(spark, tables_dir), positions)
    counts = window_genre_counts(messages.timed_events(messages.decode_messages(pending))).checkpoint(eager=True)
    results_log.write_batch(counts, log_dir or work_dir(spark, "results-log"), results_log.run_batch_id(f"resume {positions}"))
    return counts


def topic_genre_ranking(spark: SparkSession, tables_dir: str, log_dir: str | None = None, show: bool = True) -> DataFrame:
    """Topic to ranking: window counts written to a CSV results log, read back with the
    header, summed per genre and ranked. A rerun replaces its own rows of the log."""
    pin_utc(spark)
    target = log_dir or work_dir(spark, "results-log")
    results_log.write_batch(window_genre_counts(_events(spark, tables_dir)), target, results_log.run_batch_id("whole topic"))
    ranking = rank_genres(genre_totals(results_log.read_log(spark, target)))
    if show:
        results_log.show_ranking(ranking)
    return ranking


def _arrival_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = messages.decode_messages(
        tables.payload_messages(spark, tables_dir), ("broker_ts", "kafka_partition", "msg_offset")
    )
    # Unusable messages keep their place but have no event time. Only what is counted is carried along.
    timed = decoded.withColumn("event_time", parse_event_time("timestamp"))
    return batching.arrival_order(timed.drop("user_id", "track_id", "timestamp", "corrupt"))


def stream_batch_partial_counts(spark: SparkSession, tables_dir: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Partial counts per consumer batch of ``batch_size`` messages in arrival order."""
    pin_utc(spark)
    numbered = batching.with_arrival_batch(_arrival_positions(spark, tables_dir), batch_size)
    return window_genre_counts(numbered, keys=("batch_no",))


def size_or_time_batches(
    spark: SparkSession,
    tables_dir: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    flush_seconds: float = DEFAULT_FLUSH_SECONDS,
) -> DataFrame:
    """Each message's consumer batch under the size-or-time rule, and the batch's size."""
    pin_utc(spark)
    ordered = batching.arrival_order(
        tables.play_messages(spark, tables_dir).select("broker_ts", "kafka_partition", "msg_offset")
    )
    labelled = batching.with_size_or_time_batch(ordered, batch_size, flush_seconds)
    return labelled.select("kafka_partition", "msg_offset", "batch_no", "batch_size")


def demo_batch_partial_counts(
    spark: SparkSession,
    tables_dir: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    flush_seconds: float = DEFAULT_FLUSH_SECONDS,
) -> DataFrame:
    """Partial counts per size-or-time batch, window and genre."""
    pin_utc(spark)
    labelled = batching.with_size_or_time_batch(_arrival_positions(spark, tables_dir), batch_size, flush_seconds)
    return window_genre_counts(labelled, keys=("batch_no",))


def messages_before_first_unusable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a fail-fast decoder processes before it stops: the decoded messages that
    arrive before the first unusable payload (all of them when none is unusable).

    A first pass finds that payload. The second reads only messages up to its broker time
    and decodes them with ``failfast_events``, which would stop the job at an unusable one.
    """
    source = tables.payload_messages(spark, tables_dir)
    columns = ("broker_ts", "kafka_partition", "msg_offset")
    decoded = messages.decode_messages(source, columns)
    arrival = F.struct(F.unix_micros("broker_ts").alias("t"), "kafka_partition", "msg_offset")
    first_bad = decoded.where(F.col("corrupt")).agg(F.min(arrival).alias("k")).first()["k"]
    if first_bad is None:
        return decoded.drop("broker_ts", "corrupt")
    stop = F.struct(
        F.lit(first_bad["t"]).cast("bigint").alias("t"),
        F.lit(first_bad["kafka_partition"]).cast("int").alias("kafka_partition"),
        F.lit(first_bad["msg_offset"]).cast("bigint").alias("msg_offset"),
    )
    # The plain comparison reaches the scan; the exact one follows it.
    before = source.where(F.col("broker_ts").isNull() | (F.col("broker_ts") <= F.timestamp_micros(F.lit(first_bad["t"]))))
    decoded = failfast_events(messages.decode_messages(before.where(arrival < stop), columns))
    return decoded.where(~F.col("corrupt")).drop("broker_ts", "corrupt")


def failfast_events(decoded: DataFrame) -> DataFrame:
    """Decoded messages, failing the job at the first unusable payload a task meets."""
    return decoded.withColumn(
        "corrupt",
        F.when(
            F.col("corrupt"),
            F.raise_error(
                F.concat(
                    F.lit("unusable payload at partition "),
                    F.col("kafka_partition").cast("string"),
                    F.lit(" offset "),
                    F.col("msg_offset").cast("string"),
                )
            ),
        ).otherwise(F.lit(False)),
    )


def failfast_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode in fail-fast mode. The whole decode stops at an unusable payload; the result
    is the part of the topic a fail-fast consumer decodes before that payload."""
    return messages_before_first_unusable(spark, tables_dir)


def commit_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each commit of the consumer, the event time it had reached and how many stored messages waited."""
    pin_utc(spark)
    decoded = messages.decode_messages(tables.payload_messages(spark, tables_dir), ("topic", "kafka_partition", "msg_offset", "broker_ts"))
    return progress.commit_progress(decoded.withColumn("event_time", parse_event_time("timestamp")), tables.committed_offsets(spark, tables_dir))


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late the plays of each genre reach the broker, to decide how long a window must wait for them."""
    pin_utc(spark)
    return summaries.delay_quantiles(summaries.delay_summaries(_events(spark, tables_dir, ("broker_ts",))))


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields producers really send, with their types, including those that no job reads."""
    pin_utc(spark)
    return messages.field_profile(tables.payload_messages(spark, tables_dir))
