"""Keyed tables: one row per primary key, the latest record winning.

"Latest" is the greatest ``(mtime, rsvp_id)``; a tie between different rows goes to the greatest
payload in column order, and null sorts lowest everywhere. Taking a maximum is associative,
commutative and idempotent, so the same reduction serves a whole table, one micro-batch, the
union of stored micro-batches, and a micro-batch that is replayed: arrival order, redelivery and
replays cannot change the answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.operators.projections import (
    EVENT_DETAIL_PAYLOAD,
    city_group_columns,
    event_city_columns,
    event_detail_columns,
    group_event_columns,
)

VERSION = "_version"


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    version: Sequence[str] = ("mtime", "rsvp_id"),
    keep_version: bool = False,
) -> DataFrame:
    """Reduce ``rows`` to one row per non-null key, keeping the greatest
    ``(version..., payload...)`` struct.

    The reduction is a grouped ``max`` of a struct: Spark computes it partially in every task
    before the shuffle, so a hot key ships one row per task. With ``keep_version`` the version
    columns stay in a ``_version`` struct, so stored results can be reduced again later.
    """
    best = F.max(F.struct(*[F.col(c) for c in version], *[F.col(c) for c in payload])).alias("_best")
    keyed = rows.where(_all_not_null(keys)).groupBy(*keys).agg(best)
    out: list[Column] = [F.col(k) for k in keys] + [F.col("_best").getField(c).alias(c) for c in payload]
    if keep_version:
        out.append(F.struct(*[F.col("_best").getField(c).alias(c) for c in version]).alias(VERSION))
    return keyed.select(*out)


def reduce_stored(stored: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Reduce rows that already carry a ``_version`` struct (as written by ``latest_per_key``
    with ``keep_version``) to the final table."""
    version_fields = [f.name for f in stored.schema[VERSION].dataType.fields]
    flat = stored.select(*keys, *payload, *[F.col(VERSION).getField(v).alias(v) for v in version_fields])
    return latest_per_key(flat, keys, payload, version_fields)


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def distinct_pairs(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-null key tuples (a keyed table with no other columns)."""
    return rows.where(_all_not_null(keys)).select(*keys).distinct()


# --- the four tables -------------------------------------------------------------------------

EVENT_CITIES_KEYS = ("country", "city")
EVENT_DETAILS_KEYS = ("event_id",)
CITIES_GROUPS_KEYS = ("city_name", "group_id")
CITIES_GROUPS_PAYLOAD = ("group_name",)
GROUPS_EVENTS_KEYS = ("group_id", "event_id")


def event_cities_rows(rsvps: DataFrame) -> DataFrame:
    return rsvps.select(*event_city_columns())


def event_details_rows(rsvps: DataFrame) -> DataFrame:
    return rsvps.select(*event_detail_columns(), "mtime", "rsvp_id")


def cities_groups_rows(rsvps: DataFrame) -> DataFrame:
    return rsvps.select(*city_group_columns(), "mtime", "rsvp_id")


def groups_events_rows(rsvps: DataFrame) -> DataFrame:
    return rsvps.select(*group_event_columns(), "mtime", "rsvp_id")


def event_cities(rsvps: DataFrame) -> DataFrame:
    """Every (country, city) of a group ever seen, both non-null."""
    return distinct_pairs(event_cities_rows(rsvps), EVENT_CITIES_KEYS)


def event_details(rsvps: DataFrame, keep_version: bool = False) -> DataFrame:
    """Latest details per ``event_id``."""
    return latest_per_key(
        event_details_rows(rsvps), EVENT_DETAILS_KEYS, EVENT_DETAIL_PAYLOAD, keep_version=keep_version
    )


def cities_groups(rsvps: DataFrame, keep_version: bool = False) -> DataFrame:
    """Latest group name per (city_name, group_id); a group that moves stays under each city."""
    rows = cities_groups_rows(rsvps)
    table = latest_per_key(rows, CITIES_GROUPS_KEYS, CITIES_GROUPS_PAYLOAD, keep_version=keep_version)
    extra = [VERSION] if keep_version else []
    return table.select("city_name", "group_id", "group_name", *extra)


def groups_events(rsvps: DataFrame, keep_version: bool = False) -> DataFrame:
    """Latest event details per (group_id, event_id)."""
    return latest_per_key(
        groups_events_rows(rsvps), GROUPS_EVENTS_KEYS, EVENT_DETAIL_PAYLOAD, keep_version=keep_version
    )
