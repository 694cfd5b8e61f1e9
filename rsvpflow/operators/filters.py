"""Row filters: report windows, country and log retention."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.time import in_window, to_utc, window_bounds

LOG_RETENTION_HOURS = 7


def in_closed_window(df: DataFrame, as_of: datetime | str, hours: int = 6) -> DataFrame:
    """Records with ``upper - hours < t <= upper``: the upper second is in, the first second
    after the lower edge is out (the country report's window)."""
    return df.where(in_window(F.col("mtime"), window_bounds(as_of, hours), include_end=True))


def in_open_window(df: DataFrame, as_of: datetime | str, hours: int = 3) -> DataFrame:
    """Records with ``upper - hours < t < upper`` (the state and topic reports' window)."""
    return df.where(in_window(F.col("mtime"), window_bounds(as_of, hours), include_end=False))


def country_is(country: str = "us") -> Column:
    """The group's country equals ``country`` exactly (case and spaces matter)."""
    return F.col("group.group_country") == F.lit(country)


def in_country(df: DataFrame, country: str = "us") -> DataFrame:
    return df.where(country_is(country))


def retained(log: DataFrame, as_of: datetime | str, hours: int = LOG_RETENTION_HOURS) -> DataFrame:
    """Log rows a log with ``hours`` of retention still holds at ``as_of``: append time at or
    after ``as_of - hours``. The RSVP's own time plays no part."""
    cutoff = to_utc(as_of) - timedelta(hours=hours)
    return log.where(F.col("timestamp") >= F.lit(cutoff))
