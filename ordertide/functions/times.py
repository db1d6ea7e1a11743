"""Event-time parsing and formatting on ``timestamp_ntz`` columns.

Event times travel as ISO-8601 text in the local wall time of the shop.  The
loader accepts ``YYYY-MM-DD`` optionally followed by ``T`` or one space and
``HH``, ``HH:MM``, ``HH:MM:SS`` or ``HH:MM:SS.f`` (1 to 6 fraction digits),
optionally followed by ``Z`` or a ``+HH:MM`` / ``-HH:MM`` offset.  The offset
is dropped, not applied: the text already holds the wall time.  Anything else
-- empty text, surrounding spaces, a bare year, other date orders,
impossible dates -- is not a time and parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of event-time text (the calendar check happens in the cast).
ISO_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?)?\z"
)
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_time(text) -> Column:
    """True when the text has the accepted ISO date-time shape."""
    return F.coalesce(_col(text).rlike(ISO_TIME_PATTERN), F.lit(False))


def parse_time(text, millis: bool = False) -> Column:
    """Parse event-time text to ``timestamp_ntz``; NULL when it is not an ISO time.

    With ``millis=True`` the fraction is cut (not rounded) to milliseconds.
    """
    t = _col(text)
    wall = F.regexp_replace(t, _ZONE_SUFFIX, "")
    if millis:
        wall = F.regexp_replace(wall, r"(\.\d{3})\d+$", "$1")
    parsed = wall.try_cast("timestamp_ntz")
    return F.when(is_iso_time(t), parsed)


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` (no time zone involved)."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(ts))


def from_epoch_micros(us) -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", _col(us), _epoch())


def cut_to_millis(ts) -> Column:
    """Drop the sub-millisecond digits of a ``timestamp_ntz``."""
    us = epoch_micros(ts)
    return from_epoch_micros(us - F.pmod(us, F.lit(1000)))


def cut_to_seconds(ts) -> Column:
    """Drop the fraction of a second of a ``timestamp_ntz``."""
    us = epoch_micros(ts)
    return from_epoch_micros(us - F.pmod(us, F.lit(1_000_000)))


def iso_text(ts) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` followed by ``.ffffff`` unless the microseconds are 0."""
    t = _col(ts)
    base = F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d",
        F.year(t),
        F.month(t),
        F.dayofmonth(t),
        F.hour(t),
        F.minute(t),
        F.second(t),
    )
    frac = F.pmod(epoch_micros(t), F.lit(1_000_000))
    return F.when(t.isNotNull(), F.concat(base, F.when(frac != 0, F.format_string(".%06d", frac)).otherwise(F.lit(""))))


def month_key(ts) -> Column:
    """``year * 100 + month`` of a timestamp, the monthly partition key."""
    t = _col(ts)
    return (F.year(t) * 100 + F.month(t)).cast("int")

