"""The three hourly reports and their documents.

* query1, country counts: RSVP records per group country in ``(upper - 6 h, upper]``.
* query2, state groups: names of US groups per state name in ``(upper - 3 h, upper)``.
* query3, top topics: the most frequent group topic per country in ``(upper - 6 h, upper)``.

``upper`` is ``as_of`` floored to the hour, and record times are cut to whole seconds first, so
the whole second after the lower edge is out of every window and the second starting at
``upper`` is in query1 only. Every record counts: declines, redeliveries and changed answers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.documents import document_json, entry_key, statistics_json
from rsvpflow.functions.time import window_bounds
from rsvpflow.operators.aggregates import (
    count_by_country,
    count_by_topic,
    explode_topics,
    groups_by_state,
    top_topic_per_country,
)
from rsvpflow.operators.filters import in_closed_window, in_country, in_open_window
from rsvpflow.operators.joins import with_state_name
from rsvpflow.sinks.generations import replace_table

COUNTRY_HOURS = 6
STATE_HOURS = 3
TOPIC_HOURS = 6
US = "us"

# RSVP fields each report reads.
COUNTRY_FIELDS = ("mtime", "group.group_country")
STATE_FIELDS = ("mtime", "group.group_country", "group.group_state", "group.group_name")
TOPIC_FIELDS = ("mtime", "group.group_country", "group.group_topics.topic_name")
REPORT_FIELDS = tuple(dict.fromkeys(COUNTRY_FIELDS + STATE_FIELDS + TOPIC_FIELDS))

REPORT_NAMES = ("query1", "query2", "query3")


def country_counts(records: DataFrame, as_of: datetime | str, hours: int = COUNTRY_HOURS) -> DataFrame:
    """query1: ``group_country``, ``count``."""
    return count_by_country(in_closed_window(records, as_of, hours))


def us_state_rows(records: DataFrame, states: DataFrame) -> DataFrame:
    """US records joined to their state name. A states line listed twice is used once."""
    return with_state_name(in_country(records, US), states.select("code", "state_name").distinct())


def state_groups(records: DataFrame, states: DataFrame, as_of: datetime | str, hours: int = STATE_HOURS) -> DataFrame:
    """query2: ``state_name``, ``groups`` (distinct names, sorted)."""
    return groups_by_state(us_state_rows(in_open_window(records, as_of, hours), states))


def topic_pairs(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One (group_country, topic) row per topic entry of each record."""
    with_country = records.withColumn("group_country", F.col("group.group_country"))
    return explode_topics(with_country, keep=(*keep, "group_country"))


def top_topics(records: DataFrame, as_of: datetime | str, hours: int = TOPIC_HOURS) -> DataFrame:
    """query3: ``group_country``, ``topic``, ``count``."""
    return top_topic_per_country(count_by_topic(topic_pairs(in_open_window(records, as_of, hours))))


# --- documents -------------------------------------------------------------------------------

def country_entry() -> Column:
    return F.struct(entry_key(F.col("group_country")).alias("k"), F.col("count").alias("count"))


def state_entry() -> Column:
    return F.struct(entry_key(F.col("state_name")).alias("k"), F.col("groups").alias("groups"))


def topic_entry() -> Column:
    return F.struct(
        entry_key(F.col("group_country")).alias("k"),
        entry_key(F.col("topic")).alias("topic"),
        F.col("count").alias("count"),
    )


def country_value(e: Column) -> Column:
    return e.getField("count")


def state_value(e: Column) -> Column:
    return e.getField("groups")


def topic_value(e: Column) -> Column:
    return F.create_map(e.getField("topic"), e.getField("count"))


def document(report: str, rows: DataFrame, entry: Column, value, as_of, hours: int) -> DataFrame:
    """One document row: report, time_start, time_end and the statistics JSON text."""
    bounds = window_bounds(as_of, hours)
    return rows.agg(F.collect_list(entry).alias("_entries")).select(
        F.lit(report).alias("report"),
        F.lit(bounds.time_start).alias("time_start"),
        F.lit(bounds.time_end).alias("time_end"),
        statistics_json(F.col("_entries"), value).alias("statistics"),
    )


def report_documents(records: DataFrame, states: DataFrame, as_of: datetime | str) -> DataFrame:
    """The three documents (rows ``query1``, ``query2``, ``query3``) at ``as_of``."""
    return (
        document("query1", country_counts(records, as_of), country_entry(), country_value, as_of, COUNTRY_HOURS)
        .unionByName(
            document("query2", state_groups(records, states, as_of), state_entry(), state_value, as_of, STATE_HOURS)
        )
        .unionByName(
            document("query3", top_topics(records, as_of), topic_entry(), topic_value, as_of, TOPIC_HOURS)
        )
    )


def widest_window(records: DataFrame, as_of: datetime | str) -> DataFrame:
    """Records any of the three reports at ``as_of`` can use: ``(upper - 6 h, upper]``."""
    return in_closed_window(records, as_of, max(COUNTRY_HOURS, STATE_HOURS, TOPIC_HOURS))


def document_bodies(docs: DataFrame) -> DataFrame:
    """Documents as stored JSON text: ``name`` (``query1.json``, ...) and ``body``."""
    return docs.select(
        F.concat(F.col("report"), F.lit(".json")).alias("name"),
        document_json(F.col("time_start"), F.col("time_end"), F.col("statistics")).alias("body"),
        *([F.col("upper")] if "upper" in docs.columns else []),
    )


def store_documents(docs: DataFrame, store: str) -> None:
    """Store each report's document on its own under its fixed name, in place of the last one."""
    bodies = document_bodies(docs)
    for name in REPORT_NAMES:
        replace_table(bodies.where(F.col("name") == f"{name}.json").coalesce(1), f"{store}/{name}.json")


def store_hourly_documents(docs: DataFrame, store: str) -> None:
    """Store per-hour documents (with ``upper``), each stamped with its hour."""
    bodies = document_bodies(docs)
    bodies.select("name", F.col("upper").alias("written_at"), "body").write.mode("append").parquet(store)
