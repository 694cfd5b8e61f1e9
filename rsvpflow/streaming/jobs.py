"""Named streaming jobs over a folder of tables (``<folder>/<table>.parquet``).

Each job streams the stored log from its earliest offset into its own folder under the session's
shared folder, runs until it has caught up (``availableNow``), and returns the resulting table
as a DataFrame. A later call resumes from the checkpoint. In production the same ``start_*`` functions run on the one-minute trigger
against Kafka.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.operators import lookups
from rsvpflow.operators.landing import read_landed
from rsvpflow.plans import answers, reports
from rsvpflow.plans.jobs import AS_OF, states, table
from rsvpflow.session import job_dir
from rsvpflow.sources.feed import read_feed_lines
from rsvpflow.sinks.log import published_lines
from rsvpflow.sources.log import read_log_stream
from rsvpflow.streaming import feed_relay, hourly, keyed_tables, log_relay, merge
from rsvpflow.streaming.runner import run_to_end

COUNTRIES = ("us",)
EVENT_IDS = ("qzzaahotevt",)
CITY_NAMES = ("Brennick Harbor",)
GROUP_IDS = (1597433,)


def log_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored log table as a stream (a file source needs a folder, so the one file is
    named by a pattern under its folder)."""
    base = tables_dir.rstrip("/")
    return read_log_stream(spark, f"{base}/rsvp_log.parque[t]", options={"basePath": base},
                           max_files_per_trigger=max_files_per_trigger)


def stream_log_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = job_dir(spark, "log-copy", tables_dir)
    run_to_end(log_relay.start_log_copy(log_stream(spark, tables_dir), f"{run}/out", f"{run}/checkpoint", None))
    return log_relay.read_log_copy(spark, f"{run}/out")


def stream_feed_to_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON feed line published so far; lines that are neither empty nor JSON are set aside."""
    run, base = job_dir(spark, "feed-relay", tables_dir), tables_dir.rstrip("/")
    lines = read_feed_lines(spark, f"{base}/feed_lines.parque[t]", stream=True, options={"basePath": base})
    for query in feed_relay.start_feed_relay(lines, f"{run}/out", f"{run}/checkpoints", None):
        run_to_end(query)
    return published_lines(spark, f"{run}/out/log")


def hourly_reports_from_landed(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The hourly job on landed records: log rows that are new since the last call are parsed into
    Parquet by RSVP hour, and the reports read only the hours of their windows. Equals
    ``hourly_reports``."""
    run = job_dir(spark, "landed", tables_dir)
    run_to_end(log_relay.start_landing(log_stream(spark, tables_dir), f"{run}/records", f"{run}/checkpoint", None))
    hours = max(reports.COUNTRY_HOURS, reports.STATE_HOURS, reports.TOPIC_HOURS)
    window = read_landed(spark, f"{run}/records", as_of, hours)
    return reports.report_documents(window, states(spark, tables_dir), as_of)


def _keyed(spark: SparkSession, tables_dir: str, tables: tuple[str, ...]) -> str:
    run = job_dir(spark, f"keyed-{'-'.join(tables)}", tables_dir)
    query = keyed_tables.start_keyed_tables(log_stream(spark, tables_dir), f"{run}/tables",
                                            f"{run}/checkpoint", tables, None)
    run_to_end(query)
    return f"{run}/tables"


def stream_event_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_tables.read_table(spark, _keyed(spark, tables_dir, ("event_cities",)), "event_cities")


def stream_event_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_tables.read_table(spark, _keyed(spark, tables_dir, ("event_details",)), "event_details")


def stream_cities_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_tables.read_table(spark, _keyed(spark, tables_dir, ("cities_groups",)), "cities_groups")


def stream_groups_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_tables.read_table(spark, _keyed(spark, tables_dir, ("groups_events",)), "groups_events")


def stream_keyed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four tables from one parse of the stream; returns each table's row count."""
    root = _keyed(spark, tables_dir, keyed_tables.TABLES)
    counts = [
        keyed_tables.read_table(spark, root, t).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table"), "rows")
        for t in keyed_tables.TABLES
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


# --- lookups in the stored tables --------------------------------------------------------------

def stored_tables(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the four keyed tables, with everything the log holds by now in them."""
    root = _keyed(spark, tables_dir, keyed_tables.TABLES)
    keyed_tables.compact(spark, root)
    return root


def lookup_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.countries(keyed_tables.read_table(spark, stored_tables(spark, tables_dir), "event_cities"))


def lookup_cities(spark: SparkSession, tables_dir: str, countries: Sequence[str] = COUNTRIES) -> DataFrame:
    table = keyed_tables.read_table(spark, stored_tables(spark, tables_dir), "event_cities", countries)
    return lookups.cities(table, countries)


def lookup_event(spark: SparkSession, tables_dir: str, event_ids: Sequence[str] = EVENT_IDS) -> DataFrame:
    table = keyed_tables.read_table(spark, stored_tables(spark, tables_dir), "event_details", event_ids)
    return lookups.events(table, event_ids)


def lookup_groups(spark: SparkSession, tables_dir: str, city_names: Sequence[str] = CITY_NAMES) -> DataFrame:
    table = keyed_tables.read_table(spark, stored_tables(spark, tables_dir), "cities_groups", city_names)
    return lookups.groups(table, city_names)


def lookup_group_events(spark: SparkSession, tables_dir: str, group_ids: Sequence[int] = GROUP_IDS) -> DataFrame:
    table = keyed_tables.read_table(spark, stored_tables(spark, tables_dir), "groups_events", group_ids)
    return lookups.group_events(table, group_ids)


def answer_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to every key found in the captured feed, from the four stored tables."""
    root = stored_tables(spark, tables_dir)
    state = keyed_tables.current_state(spark, root)
    tables = [keyed_tables.read_table(spark, root, name, state=state) for name in keyed_tables.TABLES]
    requests = answers.requests_of(read_feed_lines(spark, table(tables_dir, "feed_lines"))).checkpoint()
    return answers.answer_requests(requests, *tables)


def stream_merge_event_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = job_dir(spark, "snapshot-merge", tables_dir)
    snapshot = spark.read.parquet(table(tables_dir, "event_snapshot"))
    query = merge.start_snapshot_merge(log_stream(spark, tables_dir), snapshot, f"{run}/table",
                                       f"{run}/checkpoint", None)
    run_to_end(query)
    return merge.read_merged(spark, f"{run}/table")


def _hourly(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    run = job_dir(spark, f"hourly-{'-'.join(parts)}", tables_dir)
    run_to_end(hourly.start_hourly(log_stream(spark, tables_dir), states(spark, tables_dir), f"{run}/out",
                                   f"{run}/checkpoint", parts, None))
    return f"{run}/out"


def hourly_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.read_windows(spark, _hourly(spark, tables_dir, "country_counts"), "country_counts")


def hourly_state_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.read_windows(spark, _hourly(spark, tables_dir, "state_groups"), "state_groups")


def hourly_top_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.read_windows(spark, _hourly(spark, tables_dir, "topic_counts"), "topic_counts")


def stream_hourly_report_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.read_windows(spark, _hourly(spark, tables_dir, *hourly.PARTS), "documents")
