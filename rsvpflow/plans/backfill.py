"""Replay the hourly job for every hour the log covers.

The run at hour ``H`` sees the rows appended in ``[H - 7 h, H)``: the log keeps seven hours and
later rows have not arrived. Rather than re-reading the log once per hour, records are aggregated by
append hour and RSVP time. The results go to the runs that saw them (the seven hours after the append
hour) and, within those, to the report windows that hold their RSVP time.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.functions.time import hour_start, hours_later, window_ends
from rsvpflow.operators.filters import LOG_RETENTION_HOURS
from rsvpflow.plans.hourly import (
    country_counts_by_hour,
    country_partials,
    documents_by_hour,
    state_groups_by_hour,
    state_partials,
    top_topics_by_hour,
    topic_partials,
)


def runs_that_saw(log_time: Column, retention_hours: int = LOG_RETENTION_HOURS) -> Column:
    """Hours H with ``H - retention <= log_time < H``: the next ``retention`` whole hours."""
    first = hour_start(log_time)
    return F.transform(F.sequence(F.lit(1), F.lit(retention_hours)), lambda k: hours_later(first, k))


def log_hours(log: DataFrame) -> tuple[datetime, datetime] | None:
    """First and last append hour of the log (a single aggregate row), or None when empty.

    Taken as epoch seconds, which no time zone of the session or the machine can shift.
    """
    hour = F.floor(F.unix_seconds("timestamp") / 3600) * 3600
    first, last = log.agg(F.min(hour), F.max(hour)).first()
    if first is None:
        return None
    return datetime.fromtimestamp(first, timezone.utc), datetime.fromtimestamp(last, timezone.utc)


def backfill_documents(spark: SparkSession, records: DataFrame, states: DataFrame, first: datetime,
                       last: datetime) -> DataFrame:
    """Documents for every hour ``first < H <= last + 1 h``.

    ``records`` are parsed log records carrying ``log_time`` (the append time). They are aggregated
    by append hour and RSVP time once, in one parse each; only these results go to the hours.
    """
    upper_max = last + timedelta(hours=1)

    def windows(t: Column, hours: int, include_end: bool) -> Column:
        both = F.array_intersect(window_ends(t, hours, include_end), runs_that_saw(F.col("log_hour")))
        return F.filter(both, lambda h: h <= F.lit(upper_max))

    hours = spark.range(1).select(
        F.explode(F.sequence(F.lit(first + timedelta(hours=1)), F.lit(upper_max), F.expr("INTERVAL 1 HOUR"))).alias("upper")
    )
    records = records.withColumn("log_hour", hour_start(F.col("log_time")))
    by = ("log_hour",)
    return documents_by_hour(
        country_counts_by_hour(country_partials(records, by), windows),
        state_groups_by_hour(state_partials(records, states, by), windows),
        top_topics_by_hour(topic_partials(records, by), windows),
        hours,
    )


def empty_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "upper timestamp, report string, time_start int, time_end int, statistics string"
    )
