"""Upsert the log's latest event details into an exported event table.

Per event the candidates are the stored row, versioned by its ``write_time``, and the log's
latest row, versioned by the ``mtime`` of its winning record. The newer version wins and a tie
goes to the log. Both sides are expressed as rows of one ordering struct, so the merge is the
same grouped maximum as the keyed tables and can run on a whole table or one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.time import millis_to_timestamp
from rsvpflow.operators.keyed import VERSION
from rsvpflow.operators.projections import EVENT_DETAIL_PAYLOAD

MERGED_COLUMNS = ("event_id", *EVENT_DETAIL_PAYLOAD, "updated_at")


# A candidate is the struct (updated_at, from_log, mtime, rsvp_id, payload...): version time
# first, then the source (the log above the snapshot on a tie), then the log's own tie-breakers.


def snapshot_candidates(snapshot: DataFrame) -> DataFrame:
    """Stored rows as merge candidates (version ``write_time``)."""
    return snapshot.select(
        "event_id",
        F.struct(
            F.col("write_time").alias("updated_at"),
            F.lit(0).alias("from_log"),
            F.lit(None).cast("bigint").alias("mtime"),
            F.lit(None).cast("bigint").alias("rsvp_id"),
            *[F.col(c) for c in EVENT_DETAIL_PAYLOAD],
        ).alias("_merge"),
    )


def log_candidates(latest: DataFrame) -> DataFrame:
    """The log's latest rows as merge candidates (version ``mtime`` as a timestamp).

    ``latest`` is ``keyed.event_details(..., keep_version=True)``.
    """
    return latest.select(
        "event_id",
        F.struct(
            millis_to_timestamp(F.col(VERSION).getField("mtime")).alias("updated_at"),
            F.lit(1).alias("from_log"),
            F.col(VERSION).getField("mtime").alias("mtime"),
            F.col(VERSION).getField("rsvp_id").alias("rsvp_id"),
            *[F.col(c) for c in EVENT_DETAIL_PAYLOAD],
        ).alias("_merge"),
    )


def reduce_candidates(candidates: DataFrame) -> DataFrame:
    """One row per event id: the greatest merge struct (null versions lowest)."""
    best = candidates.groupBy("event_id").agg(F.max("_merge").alias("_best"))
    return best.select("event_id", *[F.col("_best").getField(c).alias(c) for c in EVENT_DETAIL_PAYLOAD],
                       F.col("_best.updated_at").alias("updated_at"))


def merge_event_snapshot(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge the stored event table with the log's latest event details."""
    candidates = snapshot_candidates(snapshot).unionByName(log_candidates(latest))
    return reduce_candidates(candidates)

