"""Landing parsed records: parse the log once, store them as Parquet by RSVP hour.

The hourly reports read six hours of records, but a log is JSON, so every report over the raw log
parses all of it. Landed records are parsed once, partitioned by the hour of their RSVP time, and
stored with flat typed columns: a report then reads only the partitions of its window, only the
columns it needs, and its time filter reaches the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.functions.time import HOUR_MS, SECOND_MS, epoch_hours, rsvp_time, window_bounds
from rsvpflow.operators.parse import records

LANDED_HOUR = "rsvp_hour"


def landed_records(log: DataFrame) -> DataFrame:
    """Every RSVP record of ``log`` with its log position, append time and RSVP hour (hours since 1970)."""
    recs = records(log, None, keep=("partition", "offset", F.col("timestamp").alias("log_time")))
    return recs.withColumn(LANDED_HOUR, epoch_hours(rsvp_time(F.col("mtime"))))


def read_landed(spark: SparkSession, path: str, as_of: datetime | str | None = None,
                hours: int | None = None) -> DataFrame:
    """Landed records; with ``as_of`` and ``hours``, only the hour partitions that can hold the
    window ``(upper - hours, upper]`` are read."""
    landed = spark.read.parquet(path)
    if as_of is None or hours is None:
        return landed
    bounds = window_bounds(as_of, hours)
    in_hours = F.col(LANDED_HOUR).between(bounds.lower_ms // HOUR_MS, bounds.upper_ms // HOUR_MS)
    in_range = (F.col("mtime") >= F.lit(bounds.lower_ms + SECOND_MS)) & (F.col("mtime") < F.lit(bounds.upper_ms + SECOND_MS))
    return landed.where(in_hours & in_range)
