"""Publishing to the log and keeping it, against a plain-Python model; ranks within very large keys."""

from __future__ import annotations

import json
import os
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

import brute as B
from rsvpflow.operators.parse import decode_log
from rsvpflow.operators.ranks import rank_within
from rsvpflow.plans import jobs
from rsvpflow.session import job_dir
from rsvpflow.sinks.generations import read_current
from rsvpflow.sources.log import read_log

AS_OF = datetime(2026, 5, 16, 6, tzinfo=timezone.utc)


def test_ranks_equal_sorting_in_memory(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["hot", "hot", "hot", None, "b", "c"]), rng.randrange(5000), i) for i in range(6000)]
    found = rank_within(spark.createDataFrame(rows, "k string, x int, y int").repartition(7), ["k"], ["x", "y"], "rank").collect()
    want = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[1:]):
        want[row[0]].append(row)
    assert {tuple(r) for r in found} == {(*r, n) for group in want.values() for n, r in enumerate(group, 1)}


@pytest.fixture(params=["odd", "sf0.01"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_published_log_is_read_like_any_other(spark, tables):
    lines = {(r.path, r.line_no): r.value for r in jobs.feed_to_log(spark, tables).collect()}
    log = decode_log(read_log(spark, job_dir(spark, "feed-to-log", tables) + "/log"), keep=("path", "line_no")).collect()
    by_partition = defaultdict(list)
    for r in log:
        assert lines[r.path, r.line_no] == r.value
        by_partition[r.partition].append((r.offset, r.path, r.line_no))
    for found in by_partition.values():
        found.sort()
        assert [r[0] for r in found] == list(range(len(found)))
        assert [r[1:] for r in found] == sorted(r[1:] for r in found)
    assert len({(p, part) for part, found in by_partition.items() for _, p, _ in found}) == len({p for p, _ in lines})


def test_maintained_log(spark, tables):
    found = jobs.maintain_log(spark, tables).collect()
    old = {(r["partition"], r["offset"]): r for r in B.load(tables, "rsvp_log")}
    last = defaultdict(lambda: -1)
    for partition, offset in old:
        last[partition] = max(last[partition], offset)
    published = {(r.path, r.line_no): json.loads(r.value) for r in jobs.feed_to_log(spark, tables).collect()}
    kept, new = [r for r in found if r.path is None], [r for r in found if r.path is not None]
    cutoff = AS_OF - timedelta(hours=7)
    utc = [r["timestamp"] if r["timestamp"].tzinfo else r["timestamp"].replace(tzinfo=timezone.utc) for r in B.load(tables, "rsvp_log")]
    assert len(kept) == sum(t >= cutoff for t in utc)
    assert all(B.decode(old[r.partition, r.offset]["value"]) == r.value for r in kept)
    assert {(r.path, r.line_no): json.loads(r.value) for r in new} == published
    for partition in last:
        offsets = sorted(r.offset for r in new if r.partition == partition)
        assert offsets == list(range(last[partition] + 1, last[partition] + 1 + len(offsets)))
    again = jobs.maintain_log(spark, tables).collect()
    assert sorted(again, key=str) == sorted(found, key=str)
    assert read_current(spark, job_dir(spark, "maintained-log", tables) + "/rejected").count() > 0
