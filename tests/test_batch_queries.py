"""Every batch job against the plain-Python model, on the sample tables and their odd copy."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

import brute as B
from rsvpflow.plans import jobs
from rsvpflow.streaming import jobs as stream_jobs

UTC = timezone.utc
AS_OF = datetime(2026, 5, 15, 9, 30, tzinfo=UTC)
UPPER = B.upper_of(AS_OF)


def utc(ts):
    if ts is None:
        return None
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def rows(df):
    return Counter(tuple(utc(v) if isinstance(v, datetime) else (tuple(v) if isinstance(v, list) else v)
                         for v in r) for r in df.collect())


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def log_rows(tables):
    return B.load(tables, "rsvp_log")


@pytest.fixture(scope="module")
def recs(tables):
    return B.records_of(tables)


def keyed(row):
    return (row["partition"], row["offset"])


def test_read_log_batch(spark, tables, log_rows):
    expected = Counter((r["partition"], r["offset"], utc(r["timestamp"]), B.decode(r["value"])) for r in log_rows)
    assert rows(jobs.read_log_batch(spark, tables)) == expected


def test_validate_log_records(spark, tables, log_rows):
    expected = Counter((r["partition"], r["offset"], B.status(r["value"])) for r in log_rows)
    assert rows(jobs.validate_log_records(spark, tables)) == expected


def test_ingest_feed_lines(spark, tables):
    def st(line):
        if line == "":
            return "skipped"
        return "valid" if B.is_json(line) else "rejected"
    expected = Counter((r["path"], r["line_no"], st(r["line"])) for r in B.load(tables, "feed_lines"))
    assert rows(jobs.ingest_feed_lines(spark, tables)) == expected


def test_feed_to_log(spark, tables):
    expected = Counter((r["path"], r["line_no"], json.dumps(B.strict_loads(r["line"])))
                       for r in B.load(tables, "feed_lines") if r["line"] != "" and B.is_json(r["line"]))
    got = Counter((p, n, json.dumps(B.strict_loads(v))) for (p, n, v) in rows(jobs.feed_to_log(spark, tables)).elements())
    assert got == expected


def test_read_states(spark, tables):
    expected = Counter((r["code"], r["name"]) for r in B.load(tables, "us_states"))
    assert rows(jobs.read_states(spark, tables)) == expected


def test_projections(spark, tables, log_rows):
    parsed = [(r, B.record(r["value"]) or {}) for r in log_rows]
    exp_cities = Counter((*keyed(r), B.s(B.group(x), "group_country"), B.s(B.group(x), "group_city")) for r, x in parsed)
    assert rows(jobs.project_event_cities(spark, tables)) == exp_cities
    exp_details = Counter((*keyed(r), B.s(B.event(x), "event_id"), *B.event_detail_payload(x)) for r, x in parsed)
    assert rows(jobs.project_event_details(spark, tables)) == exp_details
    exp_cg = Counter((*keyed(r), B.s(B.group(x), "group_city"), B.s(B.group(x), "group_name"), B.i(B.group(x), "group_id"))
                     for r, x in parsed)
    assert rows(jobs.project_cities_groups(spark, tables)) == exp_cg
    exp_ge = Counter((*keyed(r), B.i(B.group(x), "group_id"), B.s(B.event(x), "event_id"), *B.event_detail_payload(x))
                     for r, x in parsed)
    assert rows(jobs.project_groups_events(spark, tables)) == exp_ge


def test_functions(spark, tables, log_rows):
    parsed = [(r, B.record(r["value"]) or {}) for r in log_rows]
    def names(x):
        return None if B.topic_list(x) is None else tuple(B.topic_list(x))

    assert rows(jobs.record_topics(spark, tables)) == Counter((*keyed(r), names(x), B.joined_topics(x)) for r, x in parsed)
    assert rows(jobs.rsvp_times(spark, tables)) == Counter((*keyed(r), B.rsvp_t(x)) for r, x in parsed)
    assert rows(jobs.event_times(spark, tables)) == Counter((*keyed(r), B.ms_to_ts(B.i(B.event(x), "time"))) for r, x in parsed)
    exp = Counter((*keyed(r), p, t) for r, x in parsed for p, t in enumerate(B.topic_list(x) or []))
    assert rows(jobs.explode_topics(spark, tables)) == exp


def test_filters(spark, tables, log_rows, recs):
    assert rows(jobs.filter_window_closed(spark, tables)) == Counter(keyed(r) for r, x in recs if B.in_window(x, UPPER, 6, True))
    assert rows(jobs.filter_window_open(spark, tables)) == Counter(keyed(r) for r, x in recs if B.in_window(x, UPPER, 3, False))
    assert rows(jobs.filter_country_us(spark, tables)) == Counter(keyed(r) for r, x in recs if B.s(B.group(x), "group_country") == "us")
    cutoff = AS_OF - timedelta(hours=7)
    assert rows(jobs.filter_retention(spark, tables)) == Counter(keyed(r) for r in log_rows if utc(r["timestamp"]) >= cutoff)


def test_join_states(spark, tables, recs):
    states = B.states_map(tables)
    exp = Counter((*keyed(r), B.s(B.group(x), "group_state"), name)
                  for r, x in recs for name in states.get(B.s(B.group(x), "group_state"), []))
    assert rows(jobs.join_states(spark, tables)) == exp


def test_whole_log_aggregations(spark, tables, recs):
    assert rows(jobs.count_by_country(spark, tables)) == Counter(
        {(k, n): 1 for k, n in Counter(B.s(B.group(x), "group_country") for _, x in recs).items()})
    exp_groups = B.state_groups(recs, B.states_map(tables))
    assert rows(jobs.groups_by_state(spark, tables)) == Counter({(k, tuple(v)): 1 for k, v in exp_groups.items()})
    counts = B.topic_counts(recs)
    assert rows(jobs.count_by_topic(spark, tables)) == Counter({(c, t, n): 1 for (c, t), n in counts.items()})
    assert rows(jobs.top_topic_per_country(spark, tables)) == Counter({(c, t, n): 1 for c, (t, n) in B.top_topics(counts).items()})


def test_keyed_tables(spark, tables, recs):
    exp_ec = {(B.s(B.group(x), "group_country"), B.s(B.group(x), "group_city")) for _, x in recs}
    exp_ec = Counter(k for k in exp_ec if None not in k)
    assert rows(jobs.table_event_cities(spark, tables)) == exp_ec
    ed = B.latest(((B.s(B.event(x), "event_id"),), B.version(x), B.event_detail_payload(x))
                  for _, x in recs if B.s(B.event(x), "event_id") is not None)
    assert rows(jobs.table_event_details(spark, tables)) == Counter((*k, *p) for k, p in ed.items())
    cg = B.latest(((B.s(B.group(x), "group_city"), B.i(B.group(x), "group_id")), B.version(x), (B.s(B.group(x), "group_name"),))
                  for _, x in recs if B.s(B.group(x), "group_city") is not None and B.i(B.group(x), "group_id") is not None)
    assert rows(jobs.table_cities_groups(spark, tables)) == Counter((*k, *p) for k, p in cg.items())
    ge = B.latest(((B.i(B.group(x), "group_id"), B.s(B.event(x), "event_id")), B.version(x), B.event_detail_payload(x))
                  for _, x in recs if B.i(B.group(x), "group_id") is not None and B.s(B.event(x), "event_id") is not None)
    assert rows(jobs.table_groups_events(spark, tables)) == Counter((*k, *p) for k, p in ge.items())


def test_lookups(spark, tables, recs):
    pairs = sorted({(B.s(B.group(x), "group_country"), B.s(B.group(x), "group_city")) for _, x in recs
                    if B.s(B.group(x), "group_country") is not None and B.s(B.group(x), "group_city") is not None})
    assert rows(stream_jobs.lookup_countries(spark, tables)) == Counter({(c,) for c, _ in pairs})
    us = [c for k, c in pairs if k == "us"]
    assert rows(stream_jobs.lookup_cities(spark, tables)) == Counter(("us", c, n + 1) for n, c in enumerate(us))
    ed = B.latest(((B.s(B.event(x), "event_id"),), B.version(x), B.event_detail_payload(x))
                  for _, x in recs if B.s(B.event(x), "event_id") is not None)
    exp_ev = Counter()
    for (eid,), p in ed.items():
        if eid == "qzzaahotevt":
            topics = None if p[2] is None else tuple(p[2].split(";"))
            exp_ev[(eid, p[0], p[1], topics, p[3], p[4], p[5])] += 1
    assert rows(stream_jobs.lookup_event(spark, tables)) == exp_ev
    cg = B.latest(((B.s(B.group(x), "group_city"), B.i(B.group(x), "group_id")), B.version(x), (B.s(B.group(x), "group_name"),))
                  for _, x in recs if B.s(B.group(x), "group_city") is not None and B.i(B.group(x), "group_id") is not None)
    in_city = sorted((gid, name) for (city, gid), (name,) in cg.items() if city == "Brennick Harbor")
    assert rows(stream_jobs.lookup_groups(spark, tables)) == Counter(("Brennick Harbor", name, gid, n + 1) for n, (gid, name) in enumerate(in_city))
    ge = B.latest(((B.i(B.group(x), "group_id"), B.s(B.event(x), "event_id")), B.version(x), B.event_detail_payload(x))
                  for _, x in recs if B.i(B.group(x), "group_id") is not None and B.s(B.event(x), "event_id") is not None)
    mine = sorted((eid, p) for (gid, eid), p in ge.items() if gid == 1597433)
    assert rows(stream_jobs.lookup_group_events(spark, tables)) == Counter((1597433, n + 1, *p) for n, (_, p) in enumerate(mine))


def test_merge_event_snapshot(spark, tables, recs):
    ed = B.latest(((B.s(B.event(x), "event_id"),), B.version(x), B.event_detail_payload(x))
                  for _, x in recs if B.s(B.event(x), "event_id") is not None)
    vers = B.latest(((B.s(B.event(x), "event_id"),), B.version(x) + B.event_detail_payload(x), B.version(x))
                    for _, x in recs if B.s(B.event(x), "event_id") is not None)
    merged = {}
    for row in B.load(tables, "event_snapshot"):
        merged[row["event_id"]] = (utc(row["write_time"]), (row["event_name"], utc(row["event_time"]), row["topics"],
                                                            row["group_name"], row["country"], row["city"]))
    for (eid,), payload in ed.items():
        mtime = vers[(eid,)][0]
        ts = B.ms_to_ts(mtime)
        old = merged.get(eid)
        if old is None or (ts is not None and ts >= old[0]):
            merged[eid] = (ts, payload)
    exp = Counter((eid, *p, ts) for eid, (ts, p) in merged.items())
    assert rows(jobs.merge_event_snapshot(spark, tables)) == exp


def test_reports(spark, tables, recs):
    c = B.country_counts(recs, UPPER)
    assert rows(jobs.report_country_counts(spark, tables)) == Counter({(k, n): 1 for k, n in c.items()})
    g = B.state_groups(recs, B.states_map(tables), UPPER)
    assert rows(jobs.report_state_groups(spark, tables)) == Counter({(k, tuple(v)): 1 for k, v in g.items()})
    t = B.top_topics(B.topic_counts(recs, lambda x: B.in_window(x, UPPER, 6, False)))
    assert rows(jobs.report_top_topics(spark, tables)) == Counter({(k, tp, n): 1 for k, (tp, n) in t.items()})
    docs = {r.report: r for r in jobs.hourly_reports(spark, tables).collect()}
    assert json.loads(docs["query1"].statistics) == B.document(c, "query1")
    assert json.loads(docs["query2"].statistics) == B.document(g, "query2")
    assert json.loads(docs["query3"].statistics) == B.document(t, "query3")
    assert (docs["query1"].time_start, docs["query1"].time_end) == (3, 9)
    assert (docs["query2"].time_start, docs["query2"].time_end) == (6, 9)


def test_serve_stored_reports(spark, tables):
    latest = {}
    for r in B.load(tables, "report_files"):
        if r["name"] not in latest or r["written_at"] > latest[r["name"]]["written_at"]:
            latest[r["name"]] = r
    assert rows(jobs.serve_stored_reports(spark, tables)) == Counter((r["name"], utc(r["written_at"]), r["body"]) for r in latest.values())


def test_report_history(spark, tables):
    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31

    def one_key(v):
        return next(iter(v.items())) if isinstance(v, dict) and len(v) == 1 else (None, None)

    expected = Counter()
    for r in B.load(tables, "report_files"):
        body = r["body"]
        if not B.is_json(body):
            continue
        doc = B.strict_loads(body)
        if not (isinstance(doc, dict) and is_int(doc.get("time_start")) and is_int(doc.get("time_end"))
                and isinstance(doc.get("statistics"), list)):
            continue
        for e in doc["statistics"]:
            key, value = one_key(e)
            topic = count = groups = None
            if r["name"] == "query1.json":
                count = value if isinstance(value, int) and not isinstance(value, bool) else None
            elif r["name"] == "query2.json":
                ok = isinstance(value, list) and all(g is None or isinstance(g, str) for g in value)
                groups = tuple(value) if ok else None
            elif r["name"] == "query3.json":
                topic, n = one_key(value)
                count = n if isinstance(n, int) and not isinstance(n, bool) else None
            expected[(r["name"], utc(r["written_at"]), doc["time_start"], doc["time_end"], key, topic, count, groups)] += 1
    assert rows(jobs.report_history(spark, tables)) == expected
