"""Topic messages to play events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.codec import STRICT_JSON_OPTIONS, payload_checks, usable_from_checks
from playtally.functions.event_time import parse_event_time
from playtally.operators.joins import broadcast_if_small
from playtally.schema import EVENT_FIELDS

MESSAGE_KEYS = ("kafka_partition", "msg_offset")


def decode_messages(messages: DataFrame, keep: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """``keep`` columns, the four event fields and ``corrupt`` for every message.

    The payload checks are produced by a one-row generator: the optimizer can neither
    push later filters below it nor merge it into later projections, so every payload is
    parsed exactly once while the rest of the plan stays in generated code.
    """
    checked = messages.select(*keep, F.inline(F.array(payload_checks(F.col("value")))))
    usable = usable_from_checks(F.col("_arr"), F.col("_member"), F.col("_utf8"), F.col("_lead"))
    flagged = checked.select(*keep, "_arr", usable.alias("_usable"))
    return flagged.select(
        *keep,
        *[F.when(F.col("_usable"), F.col("_arr")[0][name]).alias(name) for name in EVENT_FIELDS],
        (~F.col("_usable")).alias("corrupt"),
    )


def timed_events(decoded: DataFrame) -> DataFrame:
    """Usable events with their parsed ``event_time`` (NULL when it does not parse)."""
    return decoded.where(~F.col("corrupt")).withColumn("event_time", parse_event_time(F.col("timestamp")))


def unusable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload cannot be decoded, with the raw value unchanged."""
    return decode_messages(messages, messages.columns).where(F.col("corrupt")).select(*messages.columns)


def untimed_messages(messages: DataFrame) -> DataFrame:
    """Usable messages whose event time is missing or unparseable."""
    events = timed_events(decode_messages(messages))
    return events.where(F.col("event_time").isNull()).select(*MESSAGE_KEYS, "timestamp")


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Messages whose exact payload bytes arrived earlier on the same topic (producer
    retries): ``kafka_partition, msg_offset`` of the repeat and ``first_partition,
    first_offset`` of the payload's first arrival (broker time, then partition, offset).

    Messages are first counted per 64-bit payload hash; only those whose hash repeats are
    compared byte by byte. Both steps reduce map-side, so a payload repeated very often is
    never gathered in one task.
    """
    arrival = F.struct(F.col("broker_ts"), F.col("kafka_partition"), F.col("msg_offset"))
    hashed = messages.where(F.col("value").isNotNull()).withColumn("_h", F.xxhash64("value"))
    suspects = hashed.groupBy("topic", "_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    keyed = hashed.select("topic", "_h", "value", arrival.alias("_arrival")).join(broadcast_if_small(suspects), ["topic", "_h"], "left_semi")
    firsts = keyed.groupBy("topic", "_h", "value").agg(F.min("_arrival").alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = firsts.where(F.col("_n") > 1).drop("_n")
    return (
        keyed.join(repeated, ["topic", "_h", "value"])
        .where(F.col("_arrival") != F.col("_first"))
        .select(
            F.col("_arrival.kafka_partition").alias("kafka_partition"),
            F.col("_arrival.msg_offset").alias("msg_offset"),
            F.col("_first.kafka_partition").alias("first_partition"),
            F.col("_first.msg_offset").alias("first_offset"),
        )
    )


def unusable_summary(messages: DataFrame) -> DataFrame:
    """Per partition and broker hour: all messages and those with an unusable payload."""
    decoded = decode_messages(messages, ("kafka_partition", "broker_ts"))
    hour = F.date_format(F.date_trunc("hour", F.col("broker_ts")), "yyyy-MM-dd HH:mm:ss")
    return decoded.groupBy("kafka_partition", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("corrupt")).alias("unusable")
    )


def field_profile(messages: DataFrame) -> DataFrame:
    """``field, json_type, messages, first_seen, last_seen``: what the usable payloads' objects hold.

    One row per name of a top-level field and JSON type of its value. If an object repeats a name, its
    last value counts.
    """
    usable = decode_messages(messages, ("broker_ts", "value")).where(~F.col("corrupt"))
    fields = F.map_entries(F.from_json(F.col("value").cast("string"), "map<string,variant>", STRICT_JSON_OPTIONS))
    names = F.transform("fields", lambda f: f["key"])
    last = F.filter("fields", lambda f, i: ~F.array_contains(F.slice(names, i + 2, F.size("fields")), f["key"]))
    kind = F.schema_of_variant("f.value")
    json_type = (
        F.when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )
    found = usable.select("broker_ts", fields.alias("fields")).select("broker_ts", F.explode(last).alias("f"))
    return found.groupBy(F.col("f.key").alias("field"), json_type.alias("json_type")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("broker_ts").alias("first_seen"), F.max("broker_ts").alias("last_seen")
    )
