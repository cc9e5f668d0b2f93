"""Time expressions.

All calendar parts are computed from epoch values, so results do not depend on
the session time zone: a UTC day is ``floor(epoch_seconds / 86400)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}

# ISO-8601 instant text: date, 'T', time with seconds, optional fraction, zone Z or +hh:mm / -hh:mm.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
# Exactly yyyy-MM-ddTHH:mm:ssZ.
ISO_SECONDS_Z_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS["day"])).cast("int"))


def utc_year(ts) -> Column:
    """Calendar year of an instant in UTC."""
    return F.year(utc_date(ts))


def iso_instant(text) -> Column:
    """Parse ISO-8601 text with seconds, optional fraction and a zone; null when it names no real instant."""
    t = _c(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(t))


def iso_instant_strict_z(text) -> Column:
    """Parse text that is exactly ``yyyy-MM-ddTHH:mm:ssZ``; null otherwise or when the date is impossible."""
    t = _c(text)
    return F.when(t.rlike(ISO_SECONDS_Z_PATTERN), F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def whole_units_between(unit: str, start, end) -> Column:
    """Whole ``unit``s from ``start`` to ``end``, truncated toward zero (negative when end < start)."""
    diff = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    size = F.lit(MICROS[unit])
    # Long division truncating toward zero, for both signs.
    return F.when(diff >= 0, F.floor(diff / size)).otherwise(-F.floor(-diff / size)).cast("bigint")


def utc_text(ts, fmt: str = "yyyy-MM-dd'T'HH:mm:ss'Z'") -> Column:
    """Format an instant as UTC wall-clock text, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _c(ts).cast("timestamp_ntz"))
    return F.date_format(wall, fmt)


def utc_midnight(day) -> Column:
    """The instant at 00:00 UTC of a date."""
    return F.timestamp_seconds(F.unix_date(_c(day)).cast("bigint") * F.lit(86400))
