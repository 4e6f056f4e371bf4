"""Event-time parsing against a plain-Python statement of the rule, on generated texts."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtally.functions.event_time import parse_event_time

_RULE = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?"
)


def reference_parse(text):
    """UTC instant (naive) of an ISO-8601 event time, or None."""
    if text is None:
        return None
    m = _RULE.fullmatch(text)
    if not m:
        return None
    year, month, day, hour, minute, second, fraction, zone = m.groups()
    try:
        value = dt.datetime(int(year), int(month), int(day), int(hour or 0), int(minute or 0), int(second or 0),
                            int((fraction or "0").ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


@st.composite
def event_times(draw):
    date = f"{draw(st.integers(1900, 2100)):04d}-{draw(st.integers(0, 13)):02d}-{draw(st.integers(0, 32)):02d}"
    shape = draw(st.sampled_from(["date", "time", "time", "junk"]))
    if shape == "date":
        return date
    if shape == "junk":
        return draw(st.sampled_from(["", "junk", "1772410771", date + "T", date[:7], date + "T21:00", " " + date]))
    sep = draw(st.sampled_from(["T", " "]))
    clock = f"{draw(st.integers(0, 25)):02d}:{draw(st.integers(0, 60)):02d}:{draw(st.integers(0, 60)):02d}"
    digits = draw(st.integers(0, 7))
    fraction = "." + "".join(draw(st.lists(st.sampled_from("0123456789"), min_size=digits, max_size=digits))) if digits else ""
    zone = draw(st.sampled_from(["", "", "Z", "+02:00", "-00:30", "+14:00", "-11:45"]))
    return date + sep + clock + fraction + zone


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(event_times(), min_size=60, max_size=60))
def test_parse_agrees_with_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", parse_event_time(F.col("t")).alias("ts")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == reference_parse(text), text
