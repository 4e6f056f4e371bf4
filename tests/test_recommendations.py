"""Recommendations on plays made up for the test: two groups of listeners with tastes of their own."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from playtally.operators import recommendations
from playtally.operators.recommendations import listener_tracks, recommend_tracks, similar_tracks

EVENTS = "user_id string, track_id string, event_time timestamp"
AT = dt.datetime(2026, 3, 2)


def test_hidden_tracks_are_found_again(spark):
    rng = random.Random(3)
    shown, hidden = [], {}
    for user in range(300):
        taste = "jazz" if user % 3 else "rock"
        tracks = rng.sample([f"{taste}{i}" for i in range(20)], 9)
        hidden[f"u{user}"] = tracks[0]
        shown += [(f"u{user}", t, AT) for t in [*tracks[1:], "hit"]]
    played = listener_tracks(spark.createDataFrame(shown, EVENTS)).persist()
    rows = recommend_tracks(played, similar_tracks(played), k=12).collect()
    played.unpersist()
    assert len(rows) == 300 * 12 and not {(r.user_id, r.track_id) for r in rows} & {(u, t) for u, t, _ in shown}
    found = {(r.user_id, r.track_id) for r in rows}
    assert all((user, track) in found for user, track in hidden.items())


def test_new_and_unusual_listeners(spark):
    events = [("a", "x", AT), ("a", "x", AT), ("b", "y", AT), ("c", None, AT), (None, "x", AT), ("", "x", AT), ("d", "z", None), ("e", "x", AT)]
    played = listener_tracks(spark.createDataFrame(events, EVENTS))
    rows = recommend_tracks(played, similar_tracks(played)).collect()
    assert sorted(map(tuple, rows)) == [("a", 1, "y", 0.0), ("b", 1, "x", 0.0), ("e", 1, "y", 0.0)]
    assert recommend_tracks(played.limit(0), similar_tracks(played.limit(0))).count() == 0


def test_more_listeners_get_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PLAYED_PER_TASK", 20)
    events = spark.createDataFrame([(f"u{i}", f"t{(i + j) % 30}", AT) for i in range(400) for j in range(2)], EVENTS)
    played = listener_tracks(events).persist()
    rows = recommend_tracks(played, similar_tracks(played)).groupBy(F.spark_partition_id()).agg(F.count_distinct("user_id").alias("users")).collect()
    played.unpersist()
    assert sum(r.users for r in rows) == 400 and max(r.users for r in rows) <= 40
