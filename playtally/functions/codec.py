"""JSON codec of play events.

A payload is usable when it is valid UTF-8 and exactly one strict JSON object: double
quotes only, no byte-order mark, no ``NaN``, and nothing but whitespace after the object.
Its four fields become text; a non-string value becomes its compact JSON text and a
missing or null field becomes NULL. Extra keys are ignored.

Spark's JSON reader already rejects single quotes, ``NaN``, byte-order marks, arrays,
scalars and truncated text, but it stops reading after the first complete value and it
decodes invalid UTF-8 with replacement characters. Two cheap extra parses close those
gaps: wrapped in ``[...]`` the payload must be an array of exactly one element, and
wrapped in ``{"v": ...}`` it must still be an object. Text after the object either breaks
the array form or, when it starts with ``]``, the object form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playtally.schema import EVENT_FIELDS, PLAY_EVENT_SCHEMA

# Strict JSON: no single quotes, no NaN or Infinity (the others are strict by default).
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "mode": "PERMISSIVE",
}

_EVENT_ARRAY = T.ArrayType(PLAY_EVENT_SCHEMA)
_LEADING_OBJECT = r"^[ \t\r\n]*\{"


def _as_text(value: Column) -> Column:
    return value.cast("string")


def payload_checks(value: Column) -> Column:
    """``struct<_arr, _member, _utf8, _lead>``: the raw parse results of a payload.

    Each part is computed once where this struct is evaluated; ``decode_checked`` turns
    them into the decoded event. Evaluate it inside a generator (as
    ``operators.messages.decode_messages`` does) so the optimizer neither copies the JSON
    parse into pushed-down filters nor into every field.
    """
    text = _as_text(value)
    return F.struct(
        F.from_json(F.concat(F.lit("["), text, F.lit("]")), _EVENT_ARRAY, STRICT_JSON_OPTIONS).alias("_arr"),
        # Text after the object can only hide from the array form when it starts with "]",
        # so payloads without a "]" skip the second parse.
        F.when(~text.contains("]"), F.lit(True))
        .otherwise(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
        .alias("_member"),
        F.is_valid_utf8(text).alias("_utf8"),
        text.rlike(_LEADING_OBJECT).alias("_lead"),
    )


def usable_from_checks(arr: Column, member: Column, utf8: Column, lead: Column) -> Column:
    """True when the checks say the payload is one strict JSON object; never NULL."""
    return F.coalesce(utf8 & lead & (F.size(arr) == 1) & member, F.lit(False))


def usable_payload(value: Column) -> Column:
    """True when the payload (binary or string) is one strict JSON object; never NULL."""
    c = payload_checks(value)
    return usable_from_checks(c["_arr"], c["_member"], c["_utf8"], c["_lead"])


def decode_payload(value: Column) -> Column:
    """Decode a payload into ``struct<user_id, track_id, genre, timestamp, corrupt>``.

    ``corrupt`` is true exactly when the payload is not usable; the four fields are then
    NULL. A single-expression form for ad-hoc use: Spark may evaluate the parse once per
    field. Whole tables and streams go through ``operators.messages.decode_messages``.
    """
    c = payload_checks(value)
    usable = usable_from_checks(c["_arr"], c["_member"], c["_utf8"], c["_lead"])
    event = c["_arr"].getItem(0)
    return F.struct(
        *[F.when(usable, event.getField(name)).alias(name) for name in EVENT_FIELDS],
        (~usable).alias("corrupt"),
    )


def encode_event(*fields: Column | str) -> Column:
    """JSON text of a play event with exactly the four keys; NULL fields become ``null``."""
    cols = fields or EVENT_FIELDS
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
