"""Column expressions over play events. All are built-in Spark expressions (no UDFs)."""

from playtally.functions.codec import decode_payload, encode_event, usable_payload
from playtally.functions.event_time import (
    ISO_EVENT_TIME_PATTERN,
    format_utc,
    parse_event_time,
    render_iso_time,
)

__all__ = [
    "ISO_EVENT_TIME_PATTERN",
    "decode_payload",
    "encode_event",
    "format_utc",
    "parse_event_time",
    "render_iso_time",
    "usable_payload",
]
