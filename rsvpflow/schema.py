"""Schemas of the RSVP record and of the tables built from it."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# One RSVP as the feed sends it: nine top-level fields, every field nullable.
RSVP_SCHEMA = StructType(
    [
        StructField(
            "venue",
            StructType(
                [
                    StructField("venue_name", StringType()),
                    StructField("lon", DoubleType()),
                    StructField("lat", DoubleType()),
                    StructField("venue_id", DoubleType()),
                ]
            ),
        ),
        StructField("visibility", StringType()),
        StructField("response", StringType()),
        StructField("guests", LongType()),
        StructField(
            "member",
            StructType(
                [
                    StructField("member_id", LongType()),
                    StructField("photo", StringType()),
                    StructField("member_name", StringType()),
                ]
            ),
        ),
        StructField("rsvp_id", LongType()),
        StructField("mtime", LongType()),
        StructField(
            "event",
            StructType(
                [
                    StructField("event_name", StringType()),
                    StructField("event_id", StringType()),
                    StructField("time", LongType()),
                    StructField("event_url", StringType()),
                ]
            ),
        ),
        StructField(
            "group",
            StructType(
                [
                    StructField(
                        "group_topics",
                        ArrayType(
                            StructType(
                                [
                                    StructField("urlkey", StringType()),
                                    StructField("topic_name", StringType()),
                                ]
                            )
                        ),
                    ),
                    StructField("group_city", StringType()),
                    StructField("group_country", StringType()),
                    StructField("group_id", LongType()),
                    StructField("group_name", StringType()),
                    StructField("group_lon", DoubleType()),
                    StructField("group_lat", DoubleType()),
                    StructField("group_urlname", StringType()),
                    StructField("group_state", StringType()),
                ]
            ),
        ),
    ]
)

# Column order of the stored log, the same as a Kafka source produces.
LOG_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

FEED_LINES_DDL = "path STRING, line_no BIGINT, line STRING"

EVENT_SNAPSHOT_DDL = (
    "event_id STRING, event_name STRING, event_time TIMESTAMP, topics STRING, "
    "group_name STRING, country STRING, city STRING, write_time TIMESTAMP"
)

STATES_DDL = "code STRING, name STRING"

REPORT_FILES_DDL = "name STRING, written_at TIMESTAMP, body STRING"


def prune(schema: StructType, paths: list[str] | tuple[str, ...] | None) -> StructType:
    """Keep only the dotted ``paths`` of ``schema`` (e.g. ``group.group_country``).

    Parsing JSON against a pruned schema lets the parser skip every other subtree, which is the
    bulk of a record. ``None`` keeps the whole schema.
    """
    if paths is None:
        return schema
    wanted: dict[str, list[str]] = {}
    for path in paths:
        head, _, rest = path.partition(".")
        wanted.setdefault(head, [])
        if rest:
            wanted[head].append(rest)
    fields = []
    for field in schema.fields:
        if field.name not in wanted:
            continue
        sub = wanted[field.name]
        dtype = field.dataType
        if sub and isinstance(dtype, StructType):
            fields.append(StructField(field.name, prune(dtype, sub), field.nullable))
        elif sub and isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
            element = prune(dtype.elementType, sub)
            fields.append(StructField(field.name, ArrayType(element, dtype.containsNull), field.nullable))
        else:
            fields.append(field)
    missing = set(wanted) - {f.name for f in schema.fields}
    if missing:
        raise ValueError(f"unknown RSVP fields: {sorted(missing)}")
    return StructType(fields)
