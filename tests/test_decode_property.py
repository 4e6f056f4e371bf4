"""The payload decoder against a plain-Python statement of the rule, on generated
payloads: valid objects of every value type and damaged variants of them."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playtally.operators.messages import decode_messages
from playtally.schema import EVENT_FIELDS


def _reject_constant(name):
    raise ValueError(name)


def reference_decode(payload):
    """(corrupt, fields) under the rule: valid UTF-8, one strict JSON object."""
    if payload is None:
        return True, (None,) * 4
    try:
        text = payload.decode("utf-8")
        if text.startswith("﻿"):
            raise ValueError("byte-order mark")
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return True, (None,) * 4
    if not isinstance(obj, dict):
        return True, (None,) * 4

    def as_text(value):
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    return False, tuple(as_text(obj.get(name)) for name in EVENT_FIELDS)


# Text without surrogates (not encodable) and of modest size.
_text = st.text(alphabet=st.characters(exclude_categories=("Cs",)), max_size=12)
_scalar = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12), _text)
_value = st.recursive(_scalar, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(_text, inner, max_size=3)), max_leaves=6)
_keys = st.sampled_from([*EVENT_FIELDS, "x", "client"])
_object = st.dictionaries(_keys, _value, max_size=6)


# Payloads made up for the test: generated objects, some deliberately damaged.
@st.composite
def payloads(draw):
    obj = draw(_object)
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()), separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    damage = draw(st.sampled_from(["none", "none", "trailing", "close", "bracket", "bom", "truncate", "quotes", "latin1", "array", "space"]))
    if damage == "trailing":
        text += draw(st.sampled_from([" x", " {}", ", 1", "1"]))
    elif damage == "close":
        text += "}"
    elif damage == "bracket":
        text += "] " + text
    elif damage == "bom":
        text = "﻿" + text
    elif damage == "truncate" and len(text) > 1:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif damage == "quotes":
        text = text.replace('"', "'")
    elif damage == "array":
        text = "[" + text + "]"
    elif damage == "space":
        text = " \n" + text + "\t "
    data = text.encode("utf-8")
    if damage == "latin1":
        data = data + b"\xe9"
    return data


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(payloads(), min_size=40, max_size=40))
def test_decoder_agrees_with_the_rule(spark, batch):
    rows = [(0, i, p) for i, p in enumerate(batch)]
    df = spark.createDataFrame(rows, "kafka_partition int, msg_offset bigint, value binary")
    got = {r.msg_offset: (r.corrupt, (r.user_id, r.track_id, r.genre, r.timestamp)) for r in decode_messages(df).collect()}
    for i, payload in enumerate(batch):
        corrupt, fields = reference_decode(payload)
        assert got[i][0] == corrupt, payload
        for mine, theirs, name in zip(got[i][1], fields, EVENT_FIELDS):
            obj = None if corrupt else json.loads(payload.decode("utf-8")).get(name)
            if isinstance(obj, (dict, list)):
                # Nested values are compact JSON; escapes may differ (Spark writes
                # characters beyond U+FFFF as surrogate escapes), the value may not.
                assert json.loads(mine) == obj, payload
            else:
                assert mine == theirs, payload
