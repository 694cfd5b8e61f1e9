"""Expected headcount of events, from the latest answer of every RSVP."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANSWER_FIELDS = ("rsvp_id", "mtime", "event.event_id", "response", "guests")
COUNTS = ("yes", "no", "other", "guests", "expected")


def latest_answers(rsvps: DataFrame) -> DataFrame:
    """One row per RSVP id: the event, response and guests of its latest record.

    The highest mtime is the latest; ties go to the highest (event_id, response, guests), with null
    lowest. Records without an RSVP id are left out.
    """
    answer = F.struct("mtime", F.col("event.event_id").alias("event_id"), "response", "guests")
    latest = rsvps.where(F.col("rsvp_id").isNotNull()).groupBy("rsvp_id").agg(F.max(answer).alias("_latest"))
    return latest.select("rsvp_id", "_latest.event_id", "_latest.response", "_latest.guests")


def event_attendance(rsvps: DataFrame, event_details: DataFrame) -> DataFrame:
    """Every event of ``event_details`` with its yes, no and other answers, the guests that the yes
    answers bring, and ``expected`` = yes + guests. Events without answers have zeros; guests too
    many for a bigint give null."""
    yes, no = F.col("response").eqNullSafe("yes"), F.col("response").eqNullSafe("no")
    counts = latest_answers(rsvps).where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count_if(yes).alias("yes"),
        F.count_if(no).alias("no"),
        F.count_if(~yes & ~no).alias("other"),
        F.try_sum(F.when(yes, F.coalesce("guests", F.lit(0))).otherwise(0)).alias("guests"),
    )
    counts = counts.withColumn("expected", F.try_add(F.col("yes"), F.col("guests")))
    joined = event_details.select("event_id", "event_name", "event_time").join(
        counts.withColumn("_answered", F.lit(True)), "event_id", "left"
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        "event_id", "event_name", "event_time", *[F.when(F.col("_answered"), F.col(c)).otherwise(zero).alias(c) for c in COUNTS]
    )
