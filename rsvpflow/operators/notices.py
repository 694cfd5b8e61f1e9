"""Notices to members who are coming to events: changed details, and events that clash."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.time import event_time, to_utc

PROMISE_FIELDS = ("rsvp_id", "mtime", "response", "guests", "member.member_id", "event.event_id")
CHANGE_FIELDS = (*PROMISE_FIELDS, "event.event_name", "event.time", "group.group_city")


def promises(rsvps: DataFrame, *details: str) -> DataFrame:
    """RSVPs whose latest answer is exactly 'yes': rsvp_id, member_id, event_id and the ``details``, named by path.

    The highest mtime is the latest; ties go to the highest (event_id, response, guests, member_id, details),
    null lowest. RSVPs without an id, a member or an event are left out.
    """
    columns = [F.col(c).alias(c.rpartition(".")[2]) for c in ("mtime", "event.event_id", "response", "guests", "member.member_id", *details)]
    latest = rsvps.where(F.col("rsvp_id").isNotNull()).groupBy("rsvp_id").agg(F.max(F.struct(*columns)).alias("_latest")).select("rsvp_id", "_latest.*")
    return latest.where("response = 'yes' and member_id is not null and event_id is not null").drop("mtime", "response", "guests")


def change_notices(rsvps: DataFrame, event_details: DataFrame) -> DataFrame:
    """Each promise to come to an event whose name, time or city has changed since, with old and new values.

    A detail has changed if it was known then, is known now and differs; the others are null on both sides.
    """
    made = promises(rsvps, "event.event_name", "event.time", "group.group_city").select(
        "rsvp_id", "member_id", "event_id", F.col("event_name").alias("old_name"), event_time(F.col("time")).alias("old_time"), F.col("group_city").alias("old_city")
    )
    now = event_details.select("event_id", F.col("event_name").alias("new_name"), F.col("event_time").alias("new_time"), F.col("city").alias("new_city"))
    joined = made.join(now, "event_id")
    changed = {d: F.coalesce(F.col(f"old_{d}") != F.col(f"new_{d}"), F.lit(False)) for d in ("name", "time", "city")}
    values = [F.when(changed[d], F.col(f"{age}_{d}")).alias(f"{age}_{d}") for d in changed for age in ("old", "new")]
    return joined.where(changed["name"] | changed["time"] | changed["city"]).select("rsvp_id", "member_id", "event_id", *values)


def schedule_clashes(rsvps: DataFrame, event_details: DataFrame, as_of: datetime | str, gap_minutes: int = 120) -> DataFrame:
    """Pairs of events after ``as_of`` that a member has promised to come to and that start less than the gap apart.

    The first is the earlier one, or the smaller id of two that start together. Starts are dealt into slots
    as long as the gap, so an event only meets those of its own slot and the next, however many a member has.
    """
    coming = promises(rsvps).select("member_id", "event_id").distinct()
    starts = event_details.where(F.col("event_time") > F.lit(to_utc(as_of))).select("event_id", F.col("event_time").alias("start"))
    gap = gap_minutes * 60_000
    slot = F.floor(F.unix_millis("start") / gap)
    planned = coming.join(starts, "event_id")
    first = planned.select("member_id", F.col("event_id").alias("first_id"), F.col("start").alias("first_start"), F.explode(F.array(slot, slot + 1)).alias("slot"))
    second = planned.select("member_id", F.col("event_id").alias("second_id"), F.col("start").alias("second_start"), slot.alias("slot"))
    in_order = F.struct("first_start", "first_id") < F.struct("second_start", "second_id")
    near = F.unix_millis("second_start") - F.unix_millis("first_start") < gap
    return first.join(second, ["member_id", "slot"]).where(in_order & near).select("member_id", "first_id", "second_id", "first_start", "second_start")
