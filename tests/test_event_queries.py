"""Attendance, event versions, suggestions, the archive, bulk lookups and reports at given times."""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

import brute as B
from rsvpflow.operators import suggestions
from rsvpflow.plans import jobs
from rsvpflow.streaming import jobs as stream_jobs
from rsvpflow.plans.archive import archive_rsvps
from test_batch_queries import rows, utc

UTC = timezone.utc


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def recs(tables):
    return [r for _, r in B.records_of(tables)]


def low(values):
    """A sort key with None lowest."""
    return tuple((0,) if v is None else (1, v) for v in values)


def details(recs):
    found = ((B.s(B.event(r), "event_id"), B.version(r), B.event_detail_payload(r)) for r in recs)
    return B.latest(x for x in found if x[0] is not None)


def member(r):
    return B.i(B._obj(r, "member"), "member_id")


def test_event_attendance(spark, tables, recs):
    latest = {}
    for r in recs:
        key, answer = B.i(r, "rsvp_id"), (B.i(r, "mtime"), B.s(B.event(r), "event_id"), B.s(r, "response"), B.i(r, "guests"))
        if key is not None and (key not in latest or low(answer) > low(latest[key])):
            latest[key] = answer
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for _, event_id, response, guests in latest.values():
        counts[event_id][{"yes": 0, "no": 1}.get(response, 2)] += 1
        counts[event_id][3] += (guests or 0) if response == "yes" else 0
    expected = Counter(
        (key, d[0], d[1], *counts[key], counts[key][0] + counts[key][3]) for key, d in details(recs).items()
    )
    assert rows(jobs.event_attendance(spark, tables)) == expected


def test_event_details_history(spark, tables, recs):
    by_event = defaultdict(lambda: defaultdict(list))
    for r in recs:
        if B.s(B.event(r), "event_id") is not None and B.i(r, "mtime") is not None:
            by_event[B.s(B.event(r), "event_id")][B.i(r, "mtime")].append(r)
    expected = Counter()
    for key, times in by_event.items():
        versions = []
        for m in sorted(times):
            now = details(times[m])[key]
            if not versions or versions[-1][0] != now:
                versions.append((now, m))
        ends = [m for _, m in versions[1:]] + [None]
        expected.update((key, n + 1, *d, m, end) for n, ((d, m), end) in enumerate(zip(versions, ends, strict=True)))
    assert rows(jobs.event_details_history(spark, tables)) == expected


def test_related_groups(spark, tables, recs):
    members = defaultdict(set)
    for r in recs:
        if B.i(B.group(r), "group_id") is not None and member(r) is not None:
            members[B.i(B.group(r), "group_id")].add(member(r))
    groups_of = defaultdict(set)
    for g, ms in members.items():
        for m in ms:
            groups_of[m].add(g)
    expected = Counter()
    for g, ms in members.items():
        shared = Counter(o for m in ms for o in groups_of[m] if o != g)
        best = sorted((-n / len(ms | members[o]), o, n) for o, n in shared.items())[:10]
        expected.update((g, k + 1, o, n, -x) for k, (x, o, n) in enumerate(best))
    assert rows(jobs.related_groups(spark, tables)) == expected


def test_related_groups_in_blocks(spark, monkeypatch):
    """A member of every group links them all; no pair of groups may be made for it."""
    monkeypatch.setattr(suggestions, "TASK_MEMBERSHIPS", 20, raising=False)
    members = {g: {0} | {m for m in range(1, 40) if (g * m) % 11 < 2} for g in range(1, 41)}
    made_up = [((m,), (g,)) for g, ms in members.items() for m in ms]
    found = suggestions.related_groups(spark.createDataFrame(made_up, "member struct<member_id: long>, group struct<group_id: long>").checkpoint(), 3)
    expected = Counter()
    for g, ms in members.items():
        best = sorted((-len(ms & other) / len(ms | other), o, len(ms & other)) for o, other in members.items() if o != g)[:3]
        expected.update((g, k + 1, o, n, -x) for k, (x, o, n) in enumerate(best))
    assert rows(found) == expected
    assert "Join [member_id" not in found._jdf.queryExecution().executedPlan().toString()


def test_recommendations_send_no_growing_table_to_every_executor(spark, tables):
    plan = jobs.recommend_events(spark, tables)._jdf.queryExecution().executedPlan().toString()
    sent = re.findall(r"BroadcastHashJoin \[([^\]]*)\]", plan)
    assert not [keys for keys in sent if re.search("member_id|group_id|event_id", keys)]


def test_recommend_events(spark, tables, recs):
    as_of = datetime(2026, 5, 15, 18, tzinfo=UTC)
    cut = int(as_of.timestamp() * 1000)
    before = [r for r in recs if B.i(r, "mtime") is not None and B.i(r, "mtime") < cut]
    upcoming = {key for key, d in details(before).items() if d[1] is not None and d[1] > as_of}
    pairs = {(member(r), B.s(B.event(r), "event_id")) for r in before}
    members = {m for m, _ in pairs if m is not None}
    seen = defaultdict(set)
    for m, e in pairs:
        seen[m].add(e)
    got = defaultdict(list)
    for row in jobs.recommend_events(spark, tables).orderBy("member_id", "pos").collect():
        got[row.member_id].append((row.pos, row.event_id, row.score))
    popular = Counter(e for m, e in pairs if m is not None and e in upcoming)
    order = sorted(upcoming, key=lambda e: (-popular[e], e))
    later = {(member(r), B.s(B.event(r), "event_id")) for r in recs if (B.i(r, "mtime") or 0) >= cut}
    later = {(m, e) for m, e in later if m in members and e in upcoming and e not in seen[m]}
    hits = base = 0
    for m in members:
        ids = [e for _, e, _ in got[m]]
        assert [p for p, _, _ in got[m]] == list(range(1, min(10, len(upcoming - seen[m])) + 1))
        assert len(set(ids)) == len(ids) and set(ids) <= upcoming - seen[m]
        scores = [x for _, _, x in got[m]]
        assert scores == sorted(scores, reverse=True)
        hits += sum((m, e) in later for e in ids)
        base += sum((m, e) in later for e in [e for e in order if e not in seen[m]][:10])
    assert set(got) <= members
    assert hits >= 0.9 * base, (hits, base, len(later))


def test_archive_rsvps(spark, tables, scratch):
    log = jobs.log(spark, tables)
    first = {}
    for row, r in B.records_of(tables):
        place = (row["timestamp"], row["partition"], row["offset"])
        if row["value"] not in first or place < first[row["value"]][0]:
            first[row["value"]] = place, r
    expected = Counter(
        (p, o, utc(t), B.i(r, "rsvp_id"), B.s(B._obj(r, "venue"), "venue_name"), B.s(B.event(r), "event_url"), B.i(B.group(r), "group_id"))
        for (t, p, o), r in first.values()
    )
    columns = ("partition", "offset", "log_time", "rsvp_id", "venue_name", "event_url", "group_id")
    assert rows(archive_rsvps(log, f"{scratch}/whole").select(*columns)) == expected
    # The log drops its older half; the archive keeps it, and redeliveries add nothing.
    half = log.approxQuantile("offset", [0.5], 0.1)[0]
    archive_rsvps(log.where(log["offset"] <= half), f"{scratch}/parts")
    archive_rsvps(log.where(log["offset"] > half), f"{scratch}/parts")
    again = archive_rsvps(log.where(log["offset"] > half), f"{scratch}/parts")
    assert again.count() == len(first)


def test_answer_lookups(spark, tables, recs):
    asked = set()
    for row in B.load(tables, "feed_lines"):
        r = B.record(row["line"].encode())
        for route, key in (
            ("cities", B.s(B.group(r), "group_country")), ("events", B.s(B.event(r), "event_id")),
            ("groups", B.s(B.group(r), "group_city")), ("events_by_group", B.i(B.group(r), "group_id")),
        ) if r is not None else ():
            if key is not None:
                asked.add((route, str(key)))
    sizes = Counter()
    for country, _ in {(B.s(B.group(r), "group_country"), B.s(B.group(r), "group_city")) for r in recs if B.s(B.group(r), "group_city") is not None}:
        sizes["cities", country] += 1
    for key in details(recs):
        sizes["events", key] += 1
    for city, _ in {(B.s(B.group(r), "group_city"), B.i(B.group(r), "group_id")) for r in recs if B.i(B.group(r), "group_id") is not None}:
        sizes["groups", city] += 1
    for g, _ in {(B.i(B.group(r), "group_id"), B.s(B.event(r), "event_id")) for r in recs if B.s(B.event(r), "event_id") is not None}:
        sizes["events_by_group", str(g)] += 1
    expected = Counter((route, key, pos) for route, key in asked for pos in (range(1, sizes[route, key] + 1) if sizes[route, key] else (0,)))
    answers = stream_jobs.answer_lookups(spark, tables)
    assert rows(answers.select("route", "key", "pos")) == expected
    events = {key: d for key, d in details(recs).items() if ("events", key) in asked}
    found = answers.where("route = 'events' AND pos = 1").select("event_id", "event_name", "event_time", "group_name", "country", "city")
    assert rows(found) == Counter((key, d[0], d[1], *d[3:]) for key, d in events.items())


def test_hourly_reports_at(spark, tables):
    times = [datetime(2026, 5, 15, 9, 30, tzinfo=UTC), datetime(2026, 5, 15, 9, 5, tzinfo=UTC), datetime(2026, 5, 15, tzinfo=UTC)]
    times = [*times, times[0], times[0] + timedelta(days=400)]

    def found(docs):
        return {r.report: (r.time_start, r.time_end, json.loads(r.statistics)) for r in docs}

    answer = jobs.hourly_reports_at(spark, tables, times).collect()
    assert len(answer) == 3 * len(set(times))
    for at in set(times):
        expected = found(jobs.hourly_reports(spark, tables, as_of=at).collect())
        assert found(r for r in answer if r.as_of.replace(tzinfo=None) == spark_time(spark, at)) == expected
    assert jobs.hourly_reports_at(spark, tables, []).count() == 0


def spark_time(spark, at):
    """A time as Spark's rows show it on this machine."""
    return spark.createDataFrame([(at,)], "t timestamp").first().t
