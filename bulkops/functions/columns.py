"""Column-level building blocks.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation; no Python runs per row. None of the expressions depends on the session time
zone: instants are built from epoch microseconds and compared as such.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch microseconds of 0001-01-01 00:00:00 UTC and of 9999-12-31 23:59:59.999999 UTC,
# the range of instants a timestamp column may hold.
MIN_INSTANT_MICROS = -62135596800000000
MAX_INSTANT_MICROS = 253402300799999999

_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(text: str | _dt.datetime) -> Column:
    """A UTC instant literal, e.g. ``instant("2026-04-07 00:00:00")``.

    Built from epoch microseconds so the session time zone cannot shift it.
    """
    if isinstance(text, str):
        value = _dt.datetime.fromisoformat(text)
    else:
        value = text
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    delta = value - _EPOCH
    micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def wall_time(text: str) -> Column:
    """A zone-less (wall clock) timestamp literal, for ``TIMESTAMP_NTZ`` columns."""
    return F.to_timestamp_ntz(F.lit(text))


def convertible(source: Column | str) -> Column:
    """True when an epoch-microsecond value maps to an instant in years 0001-9999;
    False (never null) for a null value."""
    s = _col(source)
    return F.coalesce(s.between(F.lit(MIN_INSTANT_MICROS), F.lit(MAX_INSTANT_MICROS)), F.lit(False))


def epoch_to_timestamp(source: Column | str) -> Column:
    """Epoch microseconds to an instant, exactly; null for null or out-of-range input.

    Uses ``timestamp_micros`` rather than a division into seconds, which loses a
    microsecond for some values.
    """
    s = _col(source)
    return F.when(convertible(s), F.timestamp_micros(s))


def timestamp_to_epoch(target: Column | str) -> Column:
    """An instant to epoch microseconds (negative before 1970); null stays null."""
    return F.unix_micros(_col(target))


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in microseconds, null if either side is null."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def utc_text(ts: Column | str) -> Column:
    """An instant rendered as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC, whatever the session zone."""
    ntz = F.expr("timestampadd(MICROSECOND, 0, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    shifted = F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), ntz)
    return F.date_format(shifted, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def any_pending(pairs: Sequence[tuple[str, str]]) -> Column:
    """True when some ``(source, target)`` pair has a null target and a non-null source."""
    cond = None
    for source, target in pairs:
        one = F.col(target).isNull() & F.col(source).isNotNull()
        cond = one if cond is None else (cond | one)
    return cond


def fill_target(source: str, target: str, convert=epoch_to_timestamp) -> Column:
    """The filled value of one target: kept when set, else converted from its own source."""
    return F.coalesce(F.col(target), convert(F.col(source)))


def expired(time: Column | str, cutoff: Column) -> Column:
    """Strictly older than the cutoff. Null times are never expired (the result is False)."""
    t = _col(time)
    return F.coalesce(t < cutoff, F.lit(False))


def not_expired(time: Column | str, cutoff: Column) -> Column:
    """The complement of :func:`expired`; keeps null times, unlike a bare ``NOT (t < c)``."""
    return ~expired(time, cutoff)


def head_text(text: Column | str, n: int) -> Column:
    """The first ``n`` characters (Unicode code points) of a string, white space kept."""
    return F.substring(_col(text), 1, n)
