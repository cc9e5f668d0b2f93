"""Parsing of duration literals such as ``"10 seconds"`` or ``"1 hour"`` to microseconds."""

from __future__ import annotations

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def micros_of(duration) -> int:
    """Microseconds in ``"<n> <unit>[s]"`` (or an int, taken as microseconds)."""
    if isinstance(duration, int):
        return duration
    n, unit = duration.strip().split()
    unit = unit.lower().rstrip("s")
    return int(float(n) * _UNITS[unit])
