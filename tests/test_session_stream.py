"""Sessions kept by a stream against the batch job, with late plays, stops and restarts."""

from __future__ import annotations

import random

from playtally.operators.listening import listening_sessions
from playtally.operators.messages import decode_messages, timed_events
from playtally.sources import tables
from playtally.streaming.session_stream import Span, join_spans


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _batch_sessions(spark, tables_dir):
    return _rows(listening_sessions(timed_events(decode_messages(tables.play_messages(spark, tables_dir), ()))))


def test_spans_join_in_any_order():
    rng = random.Random(3)
    plays = [Span(t, t, 1) for t in rng.sample(range(2_000), 150)]
    whole = join_spans(plays, 10)
    assert all(b.first - a.last >= 10 for a, b in zip(whole, whole[1:], strict=False)) and sum(s.plays for s in whole) == 150
    kept: list[Span] = []
    for at in range(0, 150, 7):
        kept = join_spans([*kept, *plays[at : at + 7]], 10)
    assert kept == whole
