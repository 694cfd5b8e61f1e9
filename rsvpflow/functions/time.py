"""Time expressions: RSVP time, event start, report window bounds and hourly windows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
SECOND_MS = 1000
# Largest magnitude in epoch milliseconds that a Spark timestamp (microseconds) can hold, less ten
# days, so that hours can be added to any timestamp made here.
MAX_TIMESTAMP_MILLIS = 9_223_372_036_854_775 - 240 * HOUR_MS


def millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds to a UTC timestamp, millisecond precision kept.

    Values that a timestamp cannot hold give null instead of failing the job.
    """
    in_range = millis.between(-MAX_TIMESTAMP_MILLIS, MAX_TIMESTAMP_MILLIS)
    return F.when(in_range, F.timestamp_millis(millis))


def rsvp_time(mtime: Column) -> Column:
    """``mtime`` (epoch ms) floored to the whole second, as a timestamp: the report time axis."""
    in_range = F.when(mtime.between(-MAX_TIMESTAMP_MILLIS, MAX_TIMESTAMP_MILLIS), mtime)
    return F.timestamp_millis(in_range - F.pmod(in_range, F.lit(SECOND_MS)))


def event_time(time_ms: Column) -> Column:
    """``event.time`` read as epoch milliseconds (values sent in seconds land in 1970)."""
    return millis_to_timestamp(time_ms)


def to_utc(as_of: datetime | str) -> datetime:
    """A parameter time as an aware UTC datetime; naive values and strings are read as UTC."""
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


@dataclass(frozen=True)
class WindowBounds:
    """A report window ``(lower, upper)`` ending on the hour, with its hour-of-day labels."""

    lower: datetime
    upper: datetime

    @property
    def lower_ms(self) -> int:
        return int(self.lower.timestamp() * 1000)

    @property
    def upper_ms(self) -> int:
        return int(self.upper.timestamp() * 1000)

    @property
    def time_start(self) -> int:
        return self.lower.hour

    @property
    def time_end(self) -> int:
        return self.upper.hour


def window_bounds(as_of: datetime | str, hours: int) -> WindowBounds:
    """Floor ``as_of`` to the hour (``upper``) and step back ``hours`` (``lower``), in UTC."""
    upper = to_utc(as_of).replace(minute=0, second=0, microsecond=0)
    return WindowBounds(lower=upper - timedelta(hours=hours), upper=upper)


def in_window(mtime: Column, bounds: WindowBounds, include_end: bool) -> Column:
    """``lower < t <= upper`` (``include_end``) or ``lower < t < upper``, t = mtime cut to seconds.

    Stated on the raw milliseconds so the predicate can be pushed to a columnar scan: because the
    bounds are whole seconds, ``t > lower`` is ``mtime >= lower + 1 s`` and ``t <= upper`` is
    ``mtime < upper + 1 s``.
    """
    low = mtime >= F.lit(bounds.lower_ms + SECOND_MS)
    if include_end:
        return low & (mtime < F.lit(bounds.upper_ms + SECOND_MS))
    return low & (mtime < F.lit(bounds.upper_ms))


def epoch_hours(ts: Column) -> Column:
    """Whole hours since 1970 at ``ts``. Hours are counted, not named, so no time zone of the session shifts
    them by a part of an hour."""
    return F.floor(F.unix_seconds(ts) / 3600)


def hour_start(ts: Column) -> Column:
    """``ts`` floored to the hour, in UTC."""
    return F.timestamp_seconds(epoch_hours(ts) * 3600)


def hour_of_day(ts: Column) -> Column:
    """The UTC hour of day, 0 to 23."""
    return F.pmod(epoch_hours(ts), F.lit(24)).cast("int")


def hours_later(ts: Column, hours: int | Column) -> Column:
    """``ts`` plus a whole number of hours."""
    return F.timestamp_add("HOUR", hours if isinstance(hours, Column) else F.lit(hours), ts)


def window_time(t: Column) -> Column:
    """One time for all times that lie in the same report windows: the hour itself for a time on
    the hour, else the second after it. Records can be aggregated by it before they are placed."""
    hour = hour_start(t)
    return F.when(hour == t, hour).otherwise(F.timestamp_add("SECOND", F.lit(1), hour))


def window_ends(t: Column, hours: int, include_end: bool) -> Column:
    """All hours H whose report window holds ``t``, as an array of timestamps.

    Closed windows (``H - hours < t <= H``) start at the first hour at or after ``t``; open
    windows (``H - hours < t < H``) at the first hour strictly after it, so a time on the hour is
    in one window fewer.
    """
    first = hour_start(t)
    if include_end:
        first = F.when(first == t, first).otherwise(hours_later(first, 1))
    else:
        first = hours_later(first, 1)
    ends = F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), lambda k: hours_later(first, k))
    return F.filter(ends, lambda end: end < hours_later(t, hours))
