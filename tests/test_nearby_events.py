"""Nearby events against a comparison of all upcoming events with each other."""

from __future__ import annotations

import math
import os

import pytest

import brute as B
from rsvpflow.operators import nearby
from rsvpflow.plans import jobs
from test_batch_queries import utc
from test_event_queries import low


def apart(a, b):
    """Great-circle distance in km of two (lon, lat)."""
    (x, y), (u, v) = (map(math.radians, p) for p in (a, b))
    part = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1, math.sqrt(part))), 3)


def nearest(places, radius):
    for event, place in places.items():
        found = sorted((km, other) for other, at in places.items() if other != event and (km := apart(place, at)) <= radius)
        for pos, (km, other) in enumerate(found[:10], 1):
            yield event, pos, other, km


def same(actual, expected):
    actual, expected = sorted(map(tuple, actual)), sorted(expected)
    assert [r[:3] for r in actual] == [r[:3] for r in expected]
    assert [r[3] for r in actual] == pytest.approx([r[3] for r in expected], abs=0.0011)


def number(record, key):
    value = record.get(key) if isinstance(record, dict) else None
    return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_nearby_events(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    latest = [{}, {}]
    for _, r in B.records_of(tables):
        event = B.s(B.event(r), "event_id")
        for found, of, prefix in ((latest[0], "venue", ""), (latest[1], "group", "group_")):
            lon, lat = (number(r.get(of), prefix + c) for c in ("lon", "lat"))
            if event is not None and None not in (lon, lat) and abs(lon) <= 180 and abs(lat) <= 90:
                version = (B.i(r, "mtime"), B.i(r, "rsvp_id"), lon, lat)
                if event not in found or low(version) > low(found[event]):
                    found[event] = version
    places = {e: v[2:] for e, v in {**latest[1], **latest[0]}.items()}
    upcoming = {r.event_id for r in jobs.table_event_details(spark, tables).collect() if r.event_time and utc(r.event_time) > jobs.RECOMMEND_AS_OF}
    same(jobs.nearby_events(spark, tables).collect(), nearest({e: p for e, p in places.items() if e in upcoming}, 50))


def test_poles_date_line_and_crowds(spark):
    places = {f"crowd{i:02}": (10.0, 50.0) for i in range(30)} | {f"street{i:02}": (10.0 + i / 500, 50.0) for i in range(30)}
    places |= {"east": (179.9, 0.0), "west": (-179.9, 0.0), "pole": (0.0, 90.0), "by-pole": (120.0, 89.8), "alone": (-60.0, -40.0), "zero": (0.0, -0.0), "minus": (-0.0, 0.0)}
    frame = spark.createDataFrame([(e, *p) for e, p in places.items()], "event_id string, lon double, lat double")
    details = frame.selectExpr("event_id", "timestamp'2026-06-01' as event_time")
    same(nearby.nearby_events(frame, details, "2026-05-15T18:00:00Z").collect(), nearest(places, 50))
    assert nearby.nearby_events(frame.limit(0), details, "2026-05-15T18:00:00Z").count() == 0
