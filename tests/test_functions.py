"""Column functions: payload decoding, event-time parsing and rendering, windows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from playtally.functions.codec import decode_payload, encode_event, usable_payload
from playtally.functions.event_time import parse_event_time, render_iso_time
from playtally.operators.messages import decode_messages
from playtally.operators.window_counts import window_genre_counts, with_event_time

# Payloads below are made up for the test: typical producer output and every kind of
# damage seen on the topic.
USABLE = {
    b'{"user_id": "u1001", "track_id": "t100001", "genre": "pop", "timestamp": "2025-09-07T21:00:10.123456"}': (
        "u1001", "t100001", "pop", "2025-09-07T21:00:10.123456"),
    b'{"user_id":1001,"genre":true,"x":1}': ("1001", None, "true", None),
    b'{"genre":{"a": 1, "b": [1, 2.50]}}': (None, None, '{"a":1,"b":[1,2.5]}', None),
    b"{}": (None, None, None, None),
    b'  {"genre": "jazz "}\n': (None, None, "jazz ", None),
    b'{"genre": "\\u00e9lectronique", "timestamp": null}': (None, None, "électronique", None),
    '{"genre": "lo-fi \U0001f3a7"}'.encode(): (None, None, "lo-fi \U0001f3a7", None),
}
UNUSABLE = [
    None,
    b"",
    b"{bad",
    b"null",
    b"42",
    b'"pop"',
    b'[{"genre": "pop"}]',
    b"{'genre': 'pop'}",
    b'{"user_id": "u1',
    b'{"genre": "pop"} trailing',
    b'{"genre": "pop"}}',
    b'{"genre": "pop"}] x',
    b'{"genre": "pop"}, "x": 1',
    b'{"genre": "pop"} {"genre": "rock"}',
    b'\xef\xbb\xbf{"genre": "rock"}',
    b'{"genre": "\xe9lectro"}',
    b'{"genre": NaN}',
]


def _frame(spark, values):
    return spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "kafka_partition int, msg_offset bigint, value binary")


def test_usable_payloads_decode_to_text_fields(spark):
    rows = decode_messages(_frame(spark, list(USABLE))).orderBy("msg_offset").collect()
    for row, expected in zip(rows, USABLE.values()):
        assert not row.corrupt
        assert (row.user_id, row.track_id, row.genre, row.timestamp) == expected


def test_unusable_payloads_are_corrupt_with_null_fields(spark):
    rows = decode_messages(_frame(spark, UNUSABLE)).orderBy("msg_offset").collect()
    assert len(rows) == len(UNUSABLE)
    for row in rows:
        assert row.corrupt, row
        assert (row.user_id, row.track_id, row.genre, row.timestamp) == (None, None, None, None)


def test_column_forms_agree_with_table_form(spark):
    values = [*USABLE, *UNUSABLE]
    df = _frame(spark, values).select(
        "msg_offset", decode_payload(F.col("value")).alias("d"), usable_payload(F.col("value")).alias("u")
    )
    for row in df.collect():
        assert row.u == (not row.d.corrupt)
        assert row.u == (values[row.msg_offset] in USABLE)


def test_encode_round_trips_through_strict_decode(spark):
    # Made-up values with quotes, commas, spaces, Unicode and NULLs.
    rows = [
        ("u1", "t2", 'r&b, soul', "2025-09-07T21:00:00"),
        (None, None, None, None),
        (" u ", "", '12" mix', "x\\y"),
        ("é", "t\n1", "lo-fi \U0001f3a7", None),
    ]
    events = spark.createDataFrame(rows, "user_id string, track_id string, genre string, timestamp string")
    encoded = events.select(encode_event().alias("value"))
    for row, original in zip(encoded.collect(), rows):
        parsed = json.loads(row.value)
        assert list(parsed) == ["user_id", "track_id", "genre", "timestamp"]
        assert tuple(parsed.values()) == original
    back = decode_messages(encoded.withColumn("value", F.encode("value", "UTF-8")), ()).collect()
    assert not any(r.corrupt for r in back)
    assert Counter(tuple(r)[:4] for r in back) == Counter(rows)


TIMES = {
    "2025-09-07T21:00:00": dt.datetime(2025, 9, 7, 21, 0, 0),
    "2025-09-07T21:00:59.999999": dt.datetime(2025, 9, 7, 21, 0, 59, 999999),
    "2025-09-07T23:00:30+02:00": dt.datetime(2025, 9, 7, 21, 0, 30),
    "2025-09-07T21:00:30-00:30": dt.datetime(2025, 9, 7, 21, 30, 30),
    "2025-09-07T21:00:10Z": dt.datetime(2025, 9, 7, 21, 0, 10),
    "2025-09-07 21:00:10": dt.datetime(2025, 9, 7, 21, 0, 10),
    "2025-09-07T21:00:10.123": dt.datetime(2025, 9, 7, 21, 0, 10, 123000),
    "2025-09-07": dt.datetime(2025, 9, 7),
    "1969-12-31T23:59:30": dt.datetime(1969, 12, 31, 23, 59, 30),
}
NO_TIME = ["1757278800", "junk", "", None, "2025", "2025-09", "2025-09-07T21:00", "2025-09-07T25:00:00",
           "2025-02-30", "2025-09-07T21:00:10.1234567", " 2025-09-07T21:00:10", "2025-09-07T21:00:10 UTC",
           "2025-09-07T21:00:10+0200", "2025-9-7"]


def test_parse_event_time(spark):
    texts = [*TIMES, *NO_TIME]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_event_time(F.col("t")).alias("ts"))
    got = {r.t: r.ts for r in df.collect()}
    for text, expected in TIMES.items():
        assert got[text] == expected, text
    for text in NO_TIME:
        assert got[text] is None, text


def test_render_iso_time_drops_zero_fraction_and_round_trips(spark):
    df = spark.createDataFrame([(t,) for t in TIMES], "t string").select(
        render_iso_time(parse_event_time(F.col("t"))).alias("iso")
    )
    rendered = sorted(r.iso for r in df.collect())
    assert "2025-09-07T21:00:00" in rendered
    assert "2025-09-07T21:00:59.999999" in rendered
    assert "2025-09-07T21:00:10.123000" in rendered
    assert "2025-09-07T00:00:00" in rendered
    back = spark.createDataFrame([(t,) for t in rendered], "t string").select(parse_event_time(F.col("t")).alias("ts"))
    assert sorted(r.ts for r in back.collect()) == sorted(TIMES.values())


def test_window_bounds_are_half_open_and_epoch_aligned(spark):
    plays = spark.createDataFrame(
        [("pop", t) for t in ["2025-09-07T21:00:00", "2025-09-07T21:00:59.999999", "2025-09-07T21:01:00",
                              "2025-09-07T23:00:30+02:00", "2025-09-07", "1969-12-31T23:59:30", "junk", None]],
        "genre string, timestamp string",
    )
    counts = {(r.window_start, r.window_end): r["count"] for r in window_genre_counts(with_event_time(plays)).collect()}
    assert counts == {
        ("2025-09-07 21:00:00", "2025-09-07 21:01:00"): 3,
        ("2025-09-07 21:01:00", "2025-09-07 21:02:00"): 1,
        ("2025-09-07 00:00:00", "2025-09-07 00:01:00"): 1,
        ("1969-12-31 23:59:00", "1970-01-01 00:00:00"): 1,
    }


def test_genre_is_exact_text_and_null_is_a_group(spark):
    plays = spark.createDataFrame(
        [(g, "2025-09-07T21:00:10") for g in ["pop", "Pop", "", None, " pop", "pop"]], "genre string, timestamp string"
    )
    counts = {r.genre: r["count"] for r in window_genre_counts(with_event_time(plays)).collect()}
    assert counts == {"pop": 2, "Pop": 1, "": 1, None: 1, " pop": 1}


def test_hourly_windows(spark):
    plays = spark.createDataFrame(
        [("jazz", "2025-09-07T21:59:59.999999"), ("jazz", "2025-09-07T22:00:00"), ("jazz", "2025-09-07T21:00:00")],
        "genre string, timestamp string",
    )
    rows = sorted(tuple(r) for r in window_genre_counts(with_event_time(plays), "60 minutes").collect())
    assert rows == [
        ("2025-09-07 21:00:00", "2025-09-07 22:00:00", "jazz", 2),
        ("2025-09-07 22:00:00", "2025-09-07 23:00:00", "jazz", 1),
    ]
