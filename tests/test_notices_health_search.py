"""Notices to members, the log's health and event search against plain-Python models."""

from __future__ import annotations

import hashlib
import math
import os
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
import regex

import brute as B
from rsvpflow.operators import log_health, search
from rsvpflow.plans import jobs
from rsvpflow.session import job_dir
from test_batch_queries import rows, utc
from test_event_queries import low, member

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def details(spark, tables):
    return {r.event_id: r for r in jobs.table_event_details(spark, tables).collect()}


def promises(tables, full):
    latest = {}
    for _, r in B.records_of(tables):
        key, event = B.i(r, "rsvp_id"), B.event(r)
        more = (B.s(event, "event_name"), B.i(event, "time"), B.s(B._obj(r, "group"), "group_city")) if full else ()
        answer = (B.i(r, "mtime"), B.s(event, "event_id"), B.s(r, "response"), B.i(r, "guests"), member(r), *more)
        if key is not None and (key not in latest or low(answer) > low(latest[key])):
            latest[key] = answer
    return {k: a for k, a in latest.items() if a[2] == "yes" and a[1] is not None and a[4] is not None}


def test_change_notices(spark, tables, details):
    expected = Counter()
    for key, (_, event_id, _, _, who, name, time, city) in promises(tables, True).items():
        now = details[event_id]
        start = None if time is None else EPOCH + timedelta(milliseconds=time)
        pairs = [(name, now.event_name), (start, utc(now.event_time)), (city, now.city)]
        pairs = [p if None not in p and p[0] != p[1] else (None, None) for p in pairs]
        if any(p != (None, None) for p in pairs):
            expected[key, who, event_id, *(v for p in pairs for v in p)] += 1
    assert rows(jobs.change_notices(spark, tables)) == expected


def test_schedule_clashes(spark, tables, details):
    plans = defaultdict(set)
    for _, event_id, _, _, who in promises(tables, False).values():
        start = utc(details[event_id].event_time)
        if start and start > jobs.RECOMMEND_AS_OF:
            plans[who].add((start, event_id))
    for hours in (2, 48):
        expected = Counter(
            (who, a[1], b[1], a[0], b[0]) for who, events in plans.items() for a in events for b in events
            if a < b and b[0] - a[0] < timedelta(hours=hours)
        )
        assert rows(jobs.schedule_clashes(spark, tables, gap_minutes=60 * hours)) == expected


@pytest.mark.parametrize("block", [1 << 20, 50])
def test_log_health(spark, tables, monkeypatch, block):
    monkeypatch.setattr(log_health, "BLOCK", block)
    log = sorted(B.load(tables, "rsvp_log"), key=lambda r: (utc(r["timestamp"]), r["partition"], r["offset"]))
    hour = lambda r: utc(r["timestamp"]).replace(minute=0, second=0, microsecond=0)
    counts, late, seen = defaultdict(lambda: [0, 0, 0, 0]), defaultdict(list), set()
    for r in log:
        found, at = B.record(r["value"]), hour(r)
        counts[at][0] += 1
        if found is None:
            counts[at][1] += 1
            continue
        digest = hashlib.sha256(r["value"]).digest()
        counts[at][2] += digest in seen
        seen.add(digest)
        if B.i(found, "mtime") is not None:
            late[at].append((utc(r["timestamp"]) - EPOCH) // timedelta(milliseconds=1) - B.i(found, "mtime"))
    last = {}
    for r in sorted(log, key=lambda r: r["offset"]):
        counts[hour(r)][3] += max(0, r["offset"] - last.get(r["partition"], r["offset"]) - 1)
        last[r["partition"]] = r["offset"]
    expected, at = Counter(), hour(log[0])
    while at <= hour(log[-1]):
        found = sorted(late[at])
        expected[at, *counts[at], *([found[-(-len(found) * p // 100) - 1] for p in (50, 99, 100)] if found else [None] * 3)] += 1
        at += timedelta(hours=1)
    assert rows(jobs.log_health(spark, tables)) == expected


def test_search_events(spark, tables, details):
    def words(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", unicodedata.normalize("NFKC", text).lower())

    held = {k: Counter(words(" ".join(t for t in (d.event_name, d.topics, d.group_name) if t))) for k, d in details.items()}
    mean = sum(sum(c.values()) for c in held.values()) / len(held)
    common = Counter(w for c in held.values() for w in c)

    def best(query):
        scores = {}
        for key, c in held.items():
            if parts := [
                math.log(1 + (len(held) - common[w] + 0.5) / (common[w] + 0.5)) * 2.2 * c[w] / (c[w] + 0.3 + 0.9 * sum(c.values()) / mean)
                for w in set(words(query)) if c[w]
            ]:
                scores[key] = round(sum(parts), 6)
        return sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:10]

    def check(found, queries):
        got = defaultdict(dict)
        for r in found.collect():
            got[r.query][r.pos] = r
        for q in queries:
            want = best(q)
            assert [got[q][n].score for n in sorted(got[q])] == pytest.approx([s for _, s in want], abs=2e-6)
            assert [got[q][n].event_id for n in sorted(got[q])] == [k for k, _ in want]

    check(jobs.search_events(spark, tables), jobs.EVENT_SEARCHES)
    more = ["", "ｂｏｏｋ Club!", "nothing-like-this-xyzzy"]
    check(search.search(spark, job_dir(spark, "event-words", tables), more), more)
