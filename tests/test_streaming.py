"""Streaming jobs must end equal to the batch jobs, however the log is split, ordered,
stopped, restarted or replayed."""

from __future__ import annotations

import glob
import os
import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from rsvpflow.plans import jobs
from rsvpflow.plans.backfill import backfill_documents
from rsvpflow.plans.hourly import (
    country_counts_by_hour,
    country_partials,
    documents_by_hour,
    hours_with_rows,
    state_groups_by_hour,
    state_partials,
    top_topics_by_hour,
    topic_partials,
)
from rsvpflow.operators.parse import records
from rsvpflow.plans.reports import REPORT_FIELDS, country_counts, report_documents, state_groups, top_topics
from rsvpflow.sources.log import read_log, read_log_stream
from rsvpflow.streaming import jobs as stream_jobs
from rsvpflow.streaming import hourly, keyed_tables, log_relay, merge
from rsvpflow.streaming.runner import run_to_end

UTC = timezone.utc


def rows(df):
    def norm(v):
        if isinstance(v, datetime):
            return v.replace(tzinfo=UTC) if v.tzinfo is None else v.astimezone(UTC)
        return tuple(v) if isinstance(v, list) else v
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def log_parts(spark, tables, tmp_path_factory):
    """The log split into 6 files that arrive newest first (out of order across partitions)."""
    folder = str(tmp_path_factory.mktemp("log-parts"))
    log = read_log(spark, f"{tables}/rsvp_log.parquet")
    bucket = F.pmod(F.col("offset") + F.col("partition"), F.lit(6))
    parts = []
    for i in reversed(range(6)):
        target = f"{folder}/part{i}"
        log.where(bucket == i).coalesce(1).write.parquet(target)
        parts.append(glob.glob(f"{target}/*.parquet")[0])
    return parts


def feed(folder, parts):
    os.makedirs(folder, exist_ok=True)
    for p in parts:
        os.link(p, os.path.join(folder, os.path.basename(os.path.dirname(p)) + ".parquet"))


def drop_last_commit(checkpoint):
    """Forget the last committed micro-batch, so the next start replays it."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def run(spark, start, source, checkpoint):
    stream = read_log_stream(spark, source, max_files_per_trigger=1)
    run_to_end(start(stream, checkpoint))


def staged_run(spark, tmp, parts, start):
    """Two files, stop; restart with two more; replay the last batch; then the rest."""
    source, checkpoint = f"{tmp}/source", f"{tmp}/checkpoint"
    feed(source, parts[:2])
    run(spark, start, source, checkpoint)
    feed(source, parts[2:4])
    run(spark, start, source, checkpoint)
    drop_last_commit(checkpoint)
    feed(source, parts[4:])
    run(spark, start, source, checkpoint)


def test_log_copy_exactly_once(spark, tables, log_parts, scratch):
    out = f"{scratch}/out"
    staged_run(spark, scratch, log_parts, lambda s, cp: log_relay.start_log_copy(s, out, cp, None))
    assert rows(log_relay.read_log_copy(spark, out)) == rows(jobs.read_log_batch(spark, tables))


def test_keyed_tables_equal_batch(spark, tables, log_parts, scratch):
    root = f"{scratch}/tables"
    staged_run(spark, scratch, log_parts,
               lambda s, cp: keyed_tables.start_keyed_tables(s, root, cp, keyed_tables.TABLES, None))
    assert rows(keyed_tables.read_table(spark, root, "event_cities")) == rows(jobs.table_event_cities(spark, tables))
    assert rows(keyed_tables.read_table(spark, root, "event_details")) == rows(jobs.table_event_details(spark, tables))
    assert rows(keyed_tables.read_table(spark, root, "cities_groups")) == rows(jobs.table_cities_groups(spark, tables))
    assert rows(keyed_tables.read_table(spark, root, "groups_events")) == rows(jobs.table_groups_events(spark, tables))


def test_snapshot_merge_equal_batch(spark, tables, log_parts, scratch):
    root = f"{scratch}/merged"
    snapshot = spark.read.parquet(f"{tables}/event_snapshot.parquet")
    staged_run(spark, scratch, log_parts,
               lambda s, cp: merge.start_snapshot_merge(s, snapshot, root, cp, None))
    assert rows(merge.read_merged(spark, root)) == rows(jobs.merge_event_snapshot(spark, tables))


def batch_hourly(spark, tables):
    recs = records(read_log(spark, f"{tables}/rsvp_log.parquet"), REPORT_FIELDS)
    return recs, jobs.states(spark, tables)


def test_hourly_streams_equal_batch(spark, tables, log_parts, scratch):
    recs, states = batch_hourly(spark, tables)
    staged_run(spark, f"{scratch}/c", log_parts,
               lambda s, cp: hourly.start_hourly(s, states, f"{scratch}/c/out", cp, ("country_counts",), None))
    expected_c = country_counts_by_hour(country_partials(recs)).select("window_start", "window_end", "group_country", "count")
    assert rows(hourly.read_windows(spark, f"{scratch}/c/out", "country_counts")) == rows(expected_c)
    staged_run(spark, f"{scratch}/s", log_parts,
               lambda s, cp: hourly.start_hourly(s, states, f"{scratch}/s/out", cp, ("state_groups",), None))
    expected_s = state_groups_by_hour(state_partials(recs, states)).select("window_start", "window_end", "state_name", "groups")
    assert rows(hourly.read_windows(spark, f"{scratch}/s/out", "state_groups")) == rows(expected_s)
    staged_run(spark, f"{scratch}/t", log_parts,
               lambda s, cp: hourly.start_hourly(s, states, f"{scratch}/t/out", cp, ("topic_counts",), None))
    expected_t = top_topics_by_hour(topic_partials(recs)).select("window_start", "window_end", "group_country", "topic", "count")
    assert rows(hourly.read_windows(spark, f"{scratch}/t/out", "topic_counts")) == rows(expected_t)


def test_hourly_windows_match_single_reports(spark, tables):
    """Each hourly window equals the report run at that hour."""
    recs, states = batch_hourly(spark, tables)
    by_hour = country_counts_by_hour(country_partials(recs))
    for hour in (datetime(2026, 5, 14, 21, tzinfo=UTC) + timedelta(hours=n) for n in range(0, 30, 4)):
        one = by_hour.where(F.col("window_end") == F.lit(hour)).select("group_country", "count")
        assert rows(one) == rows(country_counts(recs, hour))
        sg = state_groups_by_hour(state_partials(recs, states)).where(F.col("window_end") == F.lit(hour)).select("state_name", "groups")
        assert rows(sg) == rows(state_groups(recs, states, hour))
        tt = top_topics_by_hour(topic_partials(recs)).where(F.col("window_end") == F.lit(hour)).select("group_country", "topic", "count")
        assert rows(tt) == rows(top_topics(recs, hour))


def test_document_stream_equals_batch(spark, tables, log_parts, scratch):
    recs, states = batch_hourly(spark, tables)
    out = f"{scratch}/out"
    staged_run(spark, scratch, log_parts,
               lambda s, cp: hourly.start_hourly(s, states, out, cp, trigger=None))
    c, s, t = country_counts_by_hour(country_partials(recs)), state_groups_by_hour(state_partials(recs, states)), top_topics_by_hour(topic_partials(recs))
    expected = documents_by_hour(c, s, t, hours_with_rows(c, s, t))
    assert rows(hourly.read_windows(spark, out, "documents")) == rows(expected)


def test_only_touched_windows_are_stored_again(spark, tables, log_parts, scratch):
    """A late record touches six windows; the others keep their version, and their rows."""
    from datetime import datetime as dt

    states = jobs.states(spark, tables)
    start = lambda s, cp: hourly.start_hourly(s, states, f"{scratch}/out", cp, trigger=None)
    feed(f"{scratch}/source", log_parts)
    run(spark, start, f"{scratch}/source", f"{scratch}/checkpoint")
    versions = lambda: {r.hour: r.v for r in spark.read.parquet(f"{scratch}/out/windows/documents").groupBy((F.unix_seconds("upper") / 3600).cast("long").alias("hour")).agg(F.max("version").alias("v")).collect()}
    before = versions()
    at = int(dt(2026, 5, 15, 3, 30, tzinfo=UTC).timestamp())
    # One record made up for the test.
    value = f'{{"mtime": {at}000, "group": {{"group_country": "zz"}}}}'.encode()
    one = read_log(spark, f"{tables}/rsvp_log.parquet").limit(1).withColumn("value", F.lit(value))
    one.coalesce(1).write.parquet(f"{scratch}/late")
    os.link(glob.glob(f"{scratch}/late/*.parquet")[0], f"{scratch}/source/late.parquet")
    run(spark, start, f"{scratch}/source", f"{scratch}/checkpoint")
    after = versions()
    assert {h for h in after if after[h] != before.get(h)} == {at // 3600 + n for n in range(1, 7)}
    found = hourly.read_windows(spark, f"{scratch}/out", "country_counts").where("group_country = 'zz'")
    assert found.count() == 6


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/New_York"])
def test_hours_do_not_depend_on_the_session_zone(spark, tables, zone):
    def results():
        found = [job(spark, tables) for job in (jobs.hourly_reports_at, jobs.backfill_hourly_reports)]
        return [sorted(tuple(r) for r in df.withColumn(df.columns[0], F.col(df.columns[0]).cast("long")).collect()) for df in found]

    def windows(folder):
        hourly_run = hourly.start_hourly(stream_jobs.log_stream(spark, tables), jobs.states(spark, tables), f"{folder}/out", f"{folder}/checkpoint", trigger=None)
        run_to_end(hourly_run)
        df = hourly.read_windows(spark, f"{folder}/out", "documents")
        return sorted(tuple(r) for r in df.withColumn("upper", F.col("upper").cast("long")).collect())

    want = results() + [windows(tempfile.mkdtemp())]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert results() + [windows(tempfile.mkdtemp())] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_backfill_matches_hourly_job_on_retained_rows(spark, tables):
    log = read_log(spark, f"{tables}/rsvp_log.parquet")
    states = jobs.states(spark, tables)
    recs = records(log, REPORT_FIELDS, keep=("timestamp",)).withColumnRenamed("timestamp", "log_time")
    first = datetime(2026, 5, 14, 18, tzinfo=UTC)
    last = datetime(2026, 5, 16, 5, tzinfo=UTC)
    docs = backfill_documents(spark, recs, states, first, last)
    got = {(r.upper.replace(tzinfo=UTC), r.report): r for r in docs.collect()}
    assert len(got) == 3 * 36
    for hour in (datetime(2026, 5, 15, 3, tzinfo=UTC), datetime(2026, 5, 16, 6, tzinfo=UTC)):
        seen = log.where((F.col("timestamp") >= F.lit(hour - timedelta(hours=7))) & (F.col("timestamp") < F.lit(hour)))
        want = {r.report: r for r in report_documents(records(seen, REPORT_FIELDS), states, hour).collect()}
        for name in ("query1", "query2", "query3"):
            assert got[(hour, name)].statistics == want[name].statistics
            assert got[(hour, name)].time_start == want[name].time_start


def test_compaction_hides_no_rows_of_a_new_checkpoint(spark, tables, log_parts, scratch, monkeypatch):
    monkeypatch.setattr(keyed_tables, "COMPACT_EVERY", 1)
    root, source = f"{scratch}/tables", f"{scratch}/source"

    def start(stream, cp):
        return keyed_tables.start_keyed_tables(stream, root, cp, keyed_tables.TABLES, None)

    feed(source, log_parts[:3])
    run(spark, start, source, f"{scratch}/first")
    feed(source, log_parts[3:])
    run(spark, start, source, f"{scratch}/second")
    assert len(keyed_tables.current_state(spark, root).upto) == 2
    assert rows(keyed_tables.read_table(spark, root, "event_cities")) == rows(jobs.table_event_cities(spark, tables))
    assert rows(keyed_tables.read_table(spark, root, "event_details")) == rows(jobs.table_event_details(spark, tables))
    assert rows(keyed_tables.read_table(spark, root, "cities_groups")) == rows(jobs.table_cities_groups(spark, tables))
    assert rows(keyed_tables.read_table(spark, root, "groups_events")) == rows(jobs.table_groups_events(spark, tables))


def test_registered_stream_resumes(spark, tables):
    assert rows(stream_jobs.hourly_country_counts(spark, tables)) == rows(stream_jobs.hourly_country_counts(spark, tables))
