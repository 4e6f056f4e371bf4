"""Retries recognised across partitions, batches and restarts. The messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random
from playtally.streaming.retry_free_counts import count_changes


def test_a_message_between_two_counted_copies_takes_one_back(spark):
    at = dt.datetime(2026, 3, 2, 12)
    rows = [(b"x", at + dt.timedelta(seconds=s), 0, s, "pop", at, new) for s, new in ((0, False), (30, False), (15, True))]
    arrivals = spark.createDataFrame(rows, "payload binary, broker_ts timestamp, kafka_partition int, msg_offset long, genre string, event_time timestamp, new boolean")
    assert [r["count"] for r in count_changes(arrivals, 20).collect()] == [-1]
    assert count_changes(arrivals, 5).first()["count"] == 1
