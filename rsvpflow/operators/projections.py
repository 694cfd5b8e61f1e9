"""Per-record projections that feed the four keyed tables.

Country, city, state and topics always belong to the RSVP's group, never to its venue.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rsvpflow.functions.time import event_time
from rsvpflow.functions.topics import join_topics

# RSVP fields each projection reads, for pruning the parse.
EVENT_CITY_FIELDS = ("group.group_country", "group.group_city")
EVENT_DETAIL_FIELDS = (
    "event.event_id",
    "event.event_name",
    "event.time",
    "group.group_topics.topic_name",
    "group.group_name",
    "group.group_country",
    "group.group_city",
)
CITY_GROUP_FIELDS = ("group.group_city", "group.group_name", "group.group_id")
GROUP_EVENT_FIELDS = ("group.group_id", *EVENT_DETAIL_FIELDS)
VERSION_FIELDS = ("mtime", "rsvp_id")


def event_city_columns() -> list[Column]:
    return [
        F.col("group.group_country").alias("country"),
        F.col("group.group_city").alias("city"),
    ]


def event_detail_columns() -> list[Column]:
    return [
        F.col("event.event_id").alias("event_id"),
        F.col("event.event_name").alias("event_name"),
        event_time(F.col("event.time")).alias("event_time"),
        join_topics(F.col("group.group_topics")).alias("topics"),
        F.col("group.group_name").alias("group_name"),
        F.col("group.group_country").alias("country"),
        F.col("group.group_city").alias("city"),
    ]


def city_group_columns() -> list[Column]:
    return [
        F.col("group.group_city").alias("city_name"),
        F.col("group.group_name").alias("group_name"),
        F.col("group.group_id").alias("group_id"),
    ]


def group_event_columns() -> list[Column]:
    return [F.col("group.group_id").alias("group_id"), *event_detail_columns()]


EVENT_DETAIL_PAYLOAD = ("event_name", "event_time", "topics", "group_name", "country", "city")
