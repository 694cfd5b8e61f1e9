"""Named batch jobs over a folder of tables (``<folder>/<table>.parquet``).

Each job reads the tables it needs from ``tables_dir`` and returns a DataFrame; nothing is
collected. The keyword defaults are example parameters for a log of May 2026.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.functions.json_text import feed_line_status, log_value_status
from rsvpflow.functions.time import event_time, rsvp_time, to_utc
from rsvpflow.functions.topics import join_topics, topic_names
from rsvpflow.operators import attendance, keyed, nearby, notices, search, suggestions, versions
from rsvpflow.operators.aggregates import (
    count_by_country as count_countries,
    count_by_topic as count_topics,
    explode_topics as explode_topic_entries,
    groups_by_state as group_names_by_state,
    top_topic_per_country as top_topics_of,
)
from rsvpflow.operators.filters import in_closed_window, in_country, in_open_window, retained
from rsvpflow.operators.joins import with_state_name
from rsvpflow.operators.log_health import log_health as health_by_hour
from rsvpflow.operators.merge import merge_event_snapshot as merge_snapshot
from rsvpflow.operators.parse import decode_log, parse_rsvps, records
from rsvpflow.operators.projections import (
    CITY_GROUP_FIELDS,
    EVENT_CITY_FIELDS,
    EVENT_DETAIL_FIELDS,
    GROUP_EVENT_FIELDS,
    VERSION_FIELDS,
    city_group_columns,
    event_city_columns,
    event_detail_columns,
    group_event_columns,
)
from rsvpflow.plans import archive, backfill, history, hourly, reports
from rsvpflow.sources.feed import read_feed_lines
from rsvpflow.sources.log import read_log
from rsvpflow.sources.reports import read_report_files
from rsvpflow.sources.states import read_states as load_states
from rsvpflow.session import job_dir, new_run_dir, shared_dir
from rsvpflow.sinks.generations import read_current, replace_table
from rsvpflow.sinks.log import append_to_log, maintained_log, publishable_lines, published_lines, rejected_lines

AS_OF = datetime.fromisoformat("2026-05-15T09:30:00+00:00")
LOG_AS_OF = datetime.fromisoformat("2026-05-16T06:00:00+00:00")
REPORT_TIMES = ("2026-05-14T20:15:00", "2026-05-15T00:00:00", "2026-05-15T09:30:00", "2026-05-17T12:00:00")
EVENT_SEARCHES = ("weekend hiking", "Python for BEGINNERS", "café culture", "日本語 exchange")
RECOMMEND_AS_OF = datetime.fromisoformat("2026-05-15T18:00:00+00:00")
KEYS = ("partition", "offset")


def table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table(tables_dir, "rsvp_log"))


def states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_states(spark, table(tables_dir, "us_states"))


# --- sources ---------------------------------------------------------------------------------

def read_log_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with its bytes decoded to text."""
    return decode_log(log(spark, tables_dir))


def validate_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row classified as empty, rejected, not_object or valid; all but the valid are also
    stored with their text, replacing those of the last run."""
    status, path = F.col("status"), new_run_dir(spark, "log-record-status")
    checked = log(spark, tables_dir).select(*KEYS, "value", log_value_status(F.col("value")).alias("status"))
    text = F.when(status != "valid", F.col("value").cast("string")).alias("text")
    checked.select(*KEYS, "status", text).write.parquet(path)  # so that each row is checked once
    stored = spark.read.parquet(path)
    replace_table(stored.where(status != "valid"), job_dir(spark, "rejected-log-records", tables_dir))
    return stored.select(*KEYS, "status")


def log_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the log received in each hour, and how much of it was broken, repeated, lost or late."""
    return health_by_hour(log(spark, tables_dir))


def rejected_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log rows that are not RSVP objects, with their status and text."""
    rows = log(spark, tables_dir).select(
        *KEYS, log_value_status(F.col("value")).alias("status"), F.col("value").cast("string").alias("text")
    )
    return rows.where(F.col("status") != "valid")


def ingest_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every captured feed line classified as skipped, valid or rejected."""
    lines = read_feed_lines(spark, table(tables_dir, "feed_lines"))
    return lines.select("path", "line_no", feed_line_status(F.col("line")).alias("status"))


def feed_to_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every JSON feed line to the log and set the rejected lines aside.

    Returns the lines in the log. It lies under the job's own folder, like the lines set aside; a
    later run appends only lines that it lacks.
    """
    out = job_dir(spark, "feed-to-log", tables_dir)
    lines = read_feed_lines(spark, table(tables_dir, "feed_lines"))
    append_to_log(publishable_lines(lines), f"{out}/log")
    replace_table(rejected_lines(lines), f"{out}/rejected")
    return published_lines(spark, f"{out}/log")


def maintain_log(spark: SparkSession, tables_dir: str, as_of: datetime = LOG_AS_OF) -> DataFrame:
    """The log with the captured feed appended and without what its retention drops, stored in the log's
    own form as the next version of the maintained log. Rejected lines are set aside."""
    out = job_dir(spark, "maintained-log", tables_dir)
    lines = read_feed_lines(spark, table(tables_dir, "feed_lines"))
    held = log(spark, tables_dir)
    if (earlier := read_current(spark, f"{out}/log", missing_ok=True)) is not None:
        held = held.unionByName(earlier.where("path is not null"), allowMissingColumns=True)
    stored = replace_table(maintained_log(held, publishable_lines(lines), as_of), f"{out}/log")
    replace_table(rejected_lines(lines), f"{out}/rejected")
    return decode_log(stored, keep=("path", "line_no"))


def read_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return states(spark, tables_dir)


# --- per-record projections and functions ----------------------------------------------------

def _per_record(spark: SparkSession, tables_dir: str, fields: Sequence[str], columns) -> DataFrame:
    parsed = parse_rsvps(log(spark, tables_dir), fields)
    return parsed.select(*KEYS, *columns)


def project_event_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(spark, tables_dir, EVENT_CITY_FIELDS, event_city_columns())


def project_event_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(spark, tables_dir, EVENT_DETAIL_FIELDS, event_detail_columns())


def project_cities_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(spark, tables_dir, CITY_GROUP_FIELDS, city_group_columns())


def project_groups_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(spark, tables_dir, GROUP_EVENT_FIELDS, group_event_columns())


def record_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's topic names as a list and as the ';'-joined stored text."""
    topics = F.col("group.group_topics")
    return _per_record(
        spark, tables_dir, ("group.group_topics.topic_name",),
        [topic_names(topics).alias("topic_names"), join_topics(topics).alias("topics")],
    )


def rsvp_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(spark, tables_dir, ("mtime",), [rsvp_time(F.col("mtime")).alias("rsvp_time")])


def event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_record(spark, tables_dir, ("event.time",), [event_time(F.col("event.time")).alias("event_time")])


def explode_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = records(log(spark, tables_dir), ("group.group_topics.topic_name",))
    return explode_topic_entries(recs, keep=KEYS, with_pos=True)


# --- filters and the join --------------------------------------------------------------------

def filter_window_closed(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF, hours: int = 6) -> DataFrame:
    return in_closed_window(records(log(spark, tables_dir), ("mtime",)), as_of, hours).select(*KEYS)


def filter_window_open(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF, hours: int = 3) -> DataFrame:
    return in_open_window(records(log(spark, tables_dir), ("mtime",)), as_of, hours).select(*KEYS)


def filter_country_us(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_country(records(log(spark, tables_dir), ("group.group_country",)), "us").select(*KEYS)


def filter_retention(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return retained(log(spark, tables_dir), as_of).select(*KEYS)


def join_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = records(log(spark, tables_dir), ("group.group_state",))
    return with_state_name(recs, states(spark, tables_dir)).select(*KEYS, "group_state", "state_name")


# --- whole-log aggregations ------------------------------------------------------------------

def count_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_countries(records(log(spark, tables_dir), ("group.group_country",)))


def groups_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = records(log(spark, tables_dir), ("group.group_country", "group.group_state", "group.group_name"))
    return group_names_by_state(reports.us_state_rows(recs, states(spark, tables_dir)))


def count_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = records(log(spark, tables_dir), ("group.group_country", "group.group_topics.topic_name"))
    return count_topics(reports.topic_pairs(recs))


def top_topic_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_topics_of(count_by_topic(spark, tables_dir))


# --- keyed tables ----------------------------------------------------------------------------

def table_event_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.event_cities(records(log(spark, tables_dir), EVENT_CITY_FIELDS))


def table_event_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.event_details(records(log(spark, tables_dir), (*EVENT_DETAIL_FIELDS, *VERSION_FIELDS)))


def table_cities_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.cities_groups(records(log(spark, tables_dir), (*CITY_GROUP_FIELDS, *VERSION_FIELDS)))


def table_groups_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.groups_events(records(log(spark, tables_dir), (*GROUP_EVENT_FIELDS, *VERSION_FIELDS)))


def archive_rsvps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every RSVP ever found in the log, typed and without redeliveries; each run adds the new ones."""
    return archive.archive_rsvps(log(spark, tables_dir), job_dir(spark, "rsvp-archive", tables_dir))


def merge_event_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported event table with the log's newer event details merged in, stored as the table's
    next version."""
    snapshot = spark.read.parquet(table(tables_dir, "event_snapshot"))
    latest = keyed.event_details(
        records(log(spark, tables_dir), (*EVENT_DETAIL_FIELDS, *VERSION_FIELDS)), keep_version=True
    )
    return replace_table(merge_snapshot(snapshot, latest), job_dir(spark, "event-table", tables_dir))


# --- events and members ----------------------------------------------------------------------

def event_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected headcount of every event, from each RSVP's latest answer and its guests."""
    answered = records(log(spark, tables_dir), attendance.ANSWER_FIELDS)
    return attendance.event_attendance(answered, table_event_details(spark, tables_dir))


def event_details_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each event's details, with the time it held."""
    return versions.event_versions(records(log(spark, tables_dir), (*EVENT_DETAIL_FIELDS, *VERSION_FIELDS)))


def change_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What has changed about an event since each member who is coming answered."""
    answered = records(log(spark, tables_dir), notices.CHANGE_FIELDS)
    return notices.change_notices(answered, table_event_details(spark, tables_dir))


def schedule_clashes(spark: SparkSession, tables_dir: str, as_of: datetime = RECOMMEND_AS_OF, gap_minutes: int = 120) -> DataFrame:
    """Upcoming events that a member has said yes to and that start at nearly the same time."""
    answered = records(log(spark, tables_dir), notices.PROMISE_FIELDS)
    return notices.schedule_clashes(answered, table_event_details(spark, tables_dir), as_of, gap_minutes)


def nearby_events(spark: SparkSession, tables_dir: str, as_of: datetime = RECOMMEND_AS_OF, radius_km: float = 50) -> DataFrame:
    """The ten nearest other upcoming events of every upcoming event."""
    places = nearby.event_places(records(log(spark, tables_dir), nearby.PLACE_FIELDS))
    return nearby.nearby_events(places, table_event_details(spark, tables_dir), as_of, radius_km)


def search_events(spark: SparkSession, tables_dir: str, queries: Sequence[str] = EVENT_SEARCHES) -> DataFrame:
    """The ten best events for each query. The index of words is stored under the job's own folder, where
    ``operators.search.search`` answers later queries without reading the log."""
    index = job_dir(spark, "event-words", tables_dir)
    search.store_index(table_event_details(spark, tables_dir), index)
    return search.search(spark, index, queries)


def related_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten groups that share most members with each group."""
    shared_dir(spark)
    return suggestions.related_groups(records(log(spark, tables_dir), suggestions.MEMBERSHIP_FIELDS))


def recommend_events(spark: SparkSession, tables_dir: str, as_of: datetime = RECOMMEND_AS_OF) -> DataFrame:
    """Ten upcoming events for every member, learned from the answers before ``as_of``."""
    shared_dir(spark)
    fields = (*GROUP_EVENT_FIELDS, *VERSION_FIELDS, "member.member_id")
    return suggestions.recommend_events(records(log(spark, tables_dir), fields).checkpoint(), as_of)


# --- reports ---------------------------------------------------------------------------------

def report_country_counts(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return reports.country_counts(records(log(spark, tables_dir), reports.COUNTRY_FIELDS), as_of)


def report_state_groups(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    recs = records(log(spark, tables_dir), reports.STATE_FIELDS)
    return reports.state_groups(recs, states(spark, tables_dir), as_of)


def report_top_topics(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return reports.top_topics(records(log(spark, tables_dir), reports.TOPIC_FIELDS), as_of)


def hourly_reports(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF,
                   store: str | None = None) -> DataFrame:
    """The three report documents at ``as_of``. Each also replaces the current document of its name
    in ``store`` (default: the job's folder under the shared folder).

    The log is parsed once; the records inside the widest report window are checkpointed to the
    shared folder, and the three reports read that small set instead of the log.
    """
    shared_dir(spark)
    recs = records(log(spark, tables_dir), reports.REPORT_FIELDS)
    window = reports.widest_window(recs, to_utc(as_of)).checkpoint(eager=True)
    docs = reports.report_documents(window, states(spark, tables_dir), as_of).checkpoint(eager=True)
    reports.store_documents(docs, store or job_dir(spark, "reports", tables_dir))
    return docs


def hourly_reports_at(spark: SparkSession, tables_dir: str, as_ofs: Sequence[datetime | str] = REPORT_TIMES) -> DataFrame:
    """The three report documents for each of several times; they are also stored, one row each."""
    recs = records(log(spark, tables_dir), reports.REPORT_FIELDS)
    docs = hourly.documents_at(recs, states(spark, tables_dir), as_ofs)
    return replace_table(docs, job_dir(spark, "reports-at", tables_dir))


def backfill_hourly_reports(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The hourly documents for every hour the log covers, each from what the log held then;
    every document is also stored, stamped with its hour, in ``store``."""
    the_log = log(spark, tables_dir)
    span = backfill.log_hours(the_log)
    if span is None:
        return backfill.empty_documents(spark)
    shared_dir(spark)
    recs = records(the_log, reports.REPORT_FIELDS, keep=("timestamp",)).withColumnRenamed("timestamp", "log_time")
    docs = backfill.backfill_documents(spark, recs, states(spark, tables_dir), *span).checkpoint(eager=True)
    reports.store_hourly_documents(docs, store or new_run_dir(spark, "backfill-reports"))
    return docs


def serve_stored_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.current_documents(read_report_files(spark, table(tables_dir, "report_files")))


def report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document as tidy rows; bodies that do not parse are stored apart."""
    rows, rejected = history.report_history(read_report_files(spark, table(tables_dir, "report_files")))
    replace_table(rejected, job_dir(spark, "rejected-reports", tables_dir))
    return rows
