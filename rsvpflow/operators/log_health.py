"""The state of the log by hour: how much arrives, and how much of it is broken, repeated, lost or late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.functions.time import epoch_hours
from rsvpflow.operators.parse import records
from rsvpflow.operators.ranks import rank_within
from rsvpflow.session import shared_dir

#: Offsets whose gaps are looked for in one go.
BLOCK = 1 << 20
COUNTS = ("received", "broken", "redelivered", "missing")


def missing_offsets(log: DataFrame) -> DataFrame:
    """(hour, missing): offsets skipped before each row of a partition, in the hour of that row.

    Gaps are found within blocks of offsets, and between the blocks of a partition from their ends, so no
    task goes through a whole partition.
    """
    rows = log.select("partition", "offset", epoch_hours(F.col("timestamp")).alias("hour"), F.floor(F.col("offset") / BLOCK).alias("block"))
    before = F.lag("offset").over(Window.partitionBy("partition", "block").orderBy("offset"))
    within = rows.withColumn("before", before).where("before is not null").select("hour", "offset", "before")
    ends = rows.groupBy("partition", "block").agg(F.min(F.struct("offset", "hour")).alias("first"), F.max("offset").alias("last"))
    between = ends.withColumn("before", F.lag("last").over(Window.partitionBy("partition").orderBy("block"))).where("before is not null")
    gaps = within.unionByName(between.select("first.hour", "first.offset", "before"))
    return gaps.groupBy("hour").agg(F.sum(F.greatest(F.lit(0), F.col("offset") - F.col("before") - 1)).alias("missing"))


def repeated_records(found: DataFrame) -> DataFrame:
    """(hour, redelivered): records whose value an earlier one has, by (timestamp, partition, offset)."""
    place = F.min(F.struct("timestamp", "partition", "offset"))
    by_hour = found.groupBy("digest", "hour").agg(F.count("*").alias("n"), place.alias("first"))
    new = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    return by_hour.withColumn("again", F.col("n") - new.cast("int")).groupBy("hour").agg(F.sum("again").alias("redelivered"))


def lags(found: DataFrame) -> DataFrame:
    """(hour, lag_p50, lag_p99, lag_max): the smallest lag that so many of the hour's lags don't exceed."""
    late = found.where("mtime is not null").select("hour", (F.unix_millis("timestamp") - F.col("mtime")).alias("lag"))
    sizes = late.groupBy("hour").agg(F.count("*").alias("n"), F.max("lag").alias("lag_max"))
    ranked = rank_within(late, ["hour"], ["lag"], "rank").join(F.broadcast(sizes), "hour")
    at = {"lag_p50": F.ceil(F.col("n") * 50 / 100), "lag_p99": F.ceil(F.col("n") * 99 / 100)}
    return ranked.groupBy("hour").agg(*[F.min(F.when(F.col("rank") == rank, F.col("lag"))).alias(c) for c, rank in at.items()], F.max("lag_max").alias("lag_max"))


def log_health(log: DataFrame) -> DataFrame:
    """One row for each UTC hour from the first append to the last.

    ``received`` counts rows, ``broken`` those that are not RSVP objects. Lags are in milliseconds between
    an answer and its append. Hours without rows have zeros, and no lags; an empty log has no hours.
    """
    shared_dir(log.sparkSession)
    hour = epoch_hours(F.col("timestamp")).alias("hour")
    keep = ("partition", "offset", "timestamp", hour, F.unhex(F.sha2("value", 256)).alias("digest"))
    found = records(log, ("mtime",), keep=keep).checkpoint()
    received = log.groupBy(hour).agg(F.count("*").alias("received"))
    valid = found.groupBy("hour").agg(F.count("*").alias("valid"))
    hours = received.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("hour"))
    for part in (received, valid, repeated_records(found), missing_offsets(log), lags(found)):
        hours = hours.join(part, "hour", "left")
    hours = hours.withColumn("broken", F.col("received") - F.coalesce("valid", F.lit(0)))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTS]
    return hours.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), *counts, "lag_p50", "lag_p99", "lag_max")
