"""Plain-Python statements of what each query returns, computed row by row.

Used only by the tests: every query is compared with these on real tables and on small
hand-made ones. They favour being obviously right over being fast.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

UTC = timezone.utc
WS = " \t\r\n"


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def strict_loads(text: str):
    """json.loads without the NaN/Infinity extension; raises on anything else that is not JSON."""
    def bad_constant(name):
        raise ValueError(name)
    return json.loads(text, parse_constant=bad_constant)


def is_json(text: str) -> bool:
    if text.strip(WS) == "" or text[:1] == "﻿":
        return False
    try:
        strict_loads(text)
        return True
    except (ValueError, RecursionError):
        return False


def decode(value: bytes | None) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", "replace")


def record(value: bytes | None) -> dict | None:
    """The RSVP object of a log value, or None when the value is not a JSON object."""
    text = decode(value)
    if text is None or not is_json(text):
        return None
    obj = strict_loads(text)
    return obj if isinstance(obj, dict) else None


def status(value: bytes | None) -> str:
    if value is None or len(value) == 0:
        return "empty"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "rejected"
    if not is_json(text):
        return "rejected"
    return "valid" if isinstance(strict_loads(text), dict) else "not_object"


# --- typed field access: a wrongly typed value is None ---------------------------------------

def _obj(d, key):
    v = d.get(key) if isinstance(d, dict) else None
    return v if isinstance(v, dict) else None


def s(d, key):
    v = d.get(key) if isinstance(d, dict) else None
    return v if isinstance(v, str) else None


def i(d, key):
    v = d.get(key) if isinstance(d, dict) else None
    return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None


def group(r):
    return _obj(r, "group")


def event(r):
    return _obj(r, "event")


def topic_list(r):
    """group_topics as a list of names (None entries for null/mistyped names), or None."""
    g = group(r)
    v = g.get("group_topics") if g else None
    if not isinstance(v, list):
        return None
    return [s(e, "topic_name") if isinstance(e, dict) else None for e in v]


def joined_topics(r):
    names = topic_list(r)
    return None if names is None else ";".join(n for n in names if n is not None)


def ms_to_ts(ms):
    if ms is None:
        return None
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=ms)


def rsvp_t(r):
    m = i(r, "mtime")
    return None if m is None else ms_to_ts(m - m % 1000)


def records_of(tables_dir):
    out = []
    for row in load(tables_dir, "rsvp_log"):
        r = record(row["value"])
        if r is not None:
            out.append((row, r))
    return out


def upper_of(as_of: datetime) -> datetime:
    return as_of.replace(minute=0, second=0, microsecond=0)


def in_window(r, upper, hours, closed):
    t = rsvp_t(r)
    if t is None:
        return False
    lower = upper - timedelta(hours=hours)
    return lower < t <= upper if closed else lower < t < upper


def states_map(tables_dir):
    m = defaultdict(list)
    for row in load(tables_dir, "us_states"):
        m[row["code"]].append(row["name"])
    return m


# --- reports ---------------------------------------------------------------------------------

def country_counts(recs, upper, hours=6):
    return Counter(s(group(r), "group_country") for _, r in recs if in_window(r, upper, hours, True))


def state_groups(recs, states, upper=None, hours=3):
    """Group names per state name; ``upper=None`` takes the whole log."""
    out = defaultdict(set)
    for _, r in recs:
        g = group(r)
        if upper is not None and not in_window(r, upper, hours, False):
            continue
        if s(g, "group_country") != "us":
            continue
        for name in set(states.get(s(g, "group_state"), [])) if s(g, "group_state") is not None else []:
            out[name]
            if s(g, "group_name") is not None:
                out[name].add(s(g, "group_name"))
    return {k: sorted(v) for k, v in out.items()}


def topic_counts(recs, keep=lambda r: True):
    c = Counter()
    for _, r in recs:
        if not keep(r):
            continue
        for name in topic_list(r) or []:
            c[(s(group(r), "group_country"), name)] += 1
    return c


def top_topics(counts):
    best = {}
    for (country, topic), n in counts.items():
        key = (-n, topic is None, topic or "")
        if country not in best or key < best[country][0]:
            best[country] = (key, topic, n)
    return {c: (t, n) for c, (_, t, n) in best.items()}


def latest(rows):
    """rows: (key, version tuple, payload tuple) -> {key: payload} with the greatest
    (version, payload), None lowest."""
    def sortable(v):
        return tuple((0,) if x is None else (1, x) for x in v)
    best = {}
    for key, version, payload in rows:
        cand = sortable(version) + sortable(payload)
        if key not in best or cand > best[key][0]:
            best[key] = (cand, payload)
    return {k: p for k, (_, p) in best.items()}


def event_detail_payload(r):
    e, g = event(r), group(r)
    return (s(e, "event_name"), ms_to_ts(i(e, "time")), joined_topics(r), s(g, "group_name"),
            s(g, "group_country"), s(g, "group_city"))


def version(r):
    return (i(r, "mtime"), i(r, "rsvp_id"))


def hour_label(ts):
    return ts.hour


def document(counts_or_groups, kind):
    entries = []
    for key, value in counts_or_groups.items():
        k = "null" if key is None else key
        if kind == "query3":
            t, n = value
            value = {("null" if t is None else t): n}
        entries.append((k, value))
    entries.sort(key=lambda kv: kv[0])
    return [{k: v} for k, v in entries]


def finite(x):
    return x is None or not isinstance(x, float) or math.isfinite(x)
