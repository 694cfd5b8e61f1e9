"""Every version of an event's details and the time it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.operators.keyed import event_details_rows
from rsvpflow.operators.projections import EVENT_DETAIL_PAYLOAD

#: Versions are first compared within slices of 2^22 ms (70 minutes) of an event's life.
SLICE_BITS = 22


def _changes(states: DataFrame, *keys: str) -> DataFrame:
    """States that differ from the one before them under the same keys, the first included."""
    before = F.lag("details").over(Window.partitionBy(*keys).orderBy("mtime"))
    return states.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col("details"))).drop("_before")


def event_versions(rsvps: DataFrame) -> DataFrame:
    """The details of each event after every change, numbered from 1, with ``valid_from`` and
    ``valid_to`` (null for the current version) in epoch milliseconds.

    Details at a time are those of the latest record up to it, so details that change back make a new
    version. Records without an event id or mtime are left out. Equal neighbours are dropped within
    slices of time first, so an event with a long history leaves few rows for the last comparison.
    """
    rows = event_details_rows(rsvps).where(F.col("event_id").isNotNull() & F.col("mtime").isNotNull())
    latest = rows.groupBy("event_id", "mtime").agg(F.max(F.struct("rsvp_id", *EVENT_DETAIL_PAYLOAD)).alias("_latest"))
    details = F.struct(*[F.col("_latest").getField(c).alias(c) for c in EVENT_DETAIL_PAYLOAD])
    states = latest.select("event_id", "mtime", details.alias("details"), F.shiftright("mtime", SLICE_BITS).alias("slice"))
    versions = _changes(_changes(states, "event_id", "slice"), "event_id")
    order = Window.partitionBy("event_id").orderBy("mtime")
    return versions.select(
        "event_id",
        F.row_number().over(order).alias("version"),
        *[F.col("details").getField(c).alias(c) for c in EVENT_DETAIL_PAYLOAD],
        F.col("mtime").alias("valid_from"),
        F.lead("mtime").over(order).alias("valid_to"),
    )
