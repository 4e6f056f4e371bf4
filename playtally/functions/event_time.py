"""Event-time parsing and rendering.

Event times are ISO-8601 text: a date, or a date and time joined by ``T`` or a space,
with up to six fraction digits and an optional ``Z`` or ``+hh:mm``/``-hh:mm`` offset.
Times without an offset are UTC; a date alone is midnight. Anything else - epoch
numbers, partial dates, impossible hours, junk, empty text - has no event time.

Spark's string-to-timestamp cast is more lenient than that (it accepts a bare year,
``yyyy-MM``, epoch-like digit runs as years, seven fraction digits, zone names), so the
text is first matched against the strict pattern and only then cast. These functions
assume the session time zone is UTC (``playtally.session.pin_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.schema import WINDOW_BOUND_FORMAT

# Accepted event-time text: date, optional time with up to 6 fraction digits and offset.
ISO_EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?\z"

WINDOW_BOUND_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_event_time(text: Column | str) -> Column:
    """The UTC instant of an event-time text, or NULL when it is missing or unparseable."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_EVENT_TIME_PATTERN), c.try_cast("timestamp"))


def parse_window_bound(text: Column | str) -> Column:
    """The instant of a ``yyyy-MM-dd HH:mm:ss`` window bound, or NULL for any other text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(WINDOW_BOUND_PATTERN), c.try_cast("timestamp"))


def format_utc(ts: Column | str, pattern: str = WINDOW_BOUND_FORMAT) -> Column:
    """Render a timestamp with a datetime pattern (UTC session)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, pattern)


def render_iso_time(ts: Column | str) -> Column:
    """Zone-less ISO-8601 text of an instant in UTC: ``yyyy-MM-ddTHH:mm:ss.ffffff``.

    The fraction has six digits and is left out, with its dot, when it is zero - the
    way the producer writes event times.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.pmod(F.unix_micros(c), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(c.isNotNull(), F.concat(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"), fraction))
