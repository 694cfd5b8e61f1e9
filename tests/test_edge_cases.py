"""Hand-made log rows covering window edges, ties, nulls, odd topic lists and bad input.

All records below are made up for the test.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute as B
from rsvpflow.functions.documents import document_json
from rsvpflow.operators import lookups
from rsvpflow.plans import jobs
from rsvpflow.streaming import jobs as stream_jobs

UTC = timezone.utc
BASE = datetime(2026, 5, 15, tzinfo=UTC)


def ms(h, m=0, s=0, milli=0):
    return int(BASE.timestamp() * 1000) + ((h * 60 + m) * 60 + s) * 1000 + milli


def rsvp(rid, mtime, country="us", state="NY", city="Aldton", gid=1, gname="Alpha", eid="e1",
         ename="Talk", etime=1782048600000, topics=("Python",)):
    group = {"group_city": city, "group_country": country, "group_id": gid, "group_name": gname,
             "group_state": state}
    if topics is not None:
        group["group_topics"] = [{"urlkey": "k", "topic_name": t} for t in topics]
    return json.dumps({"rsvp_id": rid, "mtime": mtime, "event": {"event_id": eid, "event_name": ename, "time": etime},
                       "group": group}).encode()


VALUES = [
    rsvp(1, ms(3, 0, 0, 999)),                                   # floors onto the lower edge: out
    rsvp(2, ms(3, 0, 1), topics=("Python", "Data")),             # first second after the edge: in
    rsvp(3, ms(6, 0, 0), state="CA", gname="Hikers"),            # on the 3-hour report's lower edge
    rsvp(4, ms(7), gname="Alpha Renamed", ename="Talk v2", topics=("Data", "Python")),
    rsvp(5, ms(7, 30), topics=()),                               # empty topic list
    rsvp(6, ms(8), state="ZZ", topics=("A;B", None)),            # unknown state, ';' and null name
    rsvp(7, ms(8, 10), country="gb", state=None, topics=("Run", "Fit")),   # tie: Fit wins
    rsvp(8, ms(9, 0, 0, 500), country="gb", state=None, topics=("Run",)),  # upper second: country report only
    rsvp(9, ms(9, 0, 1), country="de", state=None, topics=None),           # after the window
    rsvp(10, ms(8, 20), country=None, state=None, gid=3_000_000_000, eid=None, topics=(None, None)),
    rsvp(4, ms(7), gname="Alpha Renamed", ename="Talk v2", topics=("Data", "Python")),  # redelivery
    rsvp(11, ms(5), ename="Talk OLD", etime=1782048600),         # older, arrives later; time in seconds
    rsvp(12, ms(7), gname="Alpha Renamed", ename="Talk v2", topics=("Data", "Python"), eid="e2"),
    rsvp(12, ms(7), gname="Alpha Renamed", ename="Talk v3", topics=("Data", "Python"), eid="e2"),  # same version, higher payload
    b'{"mtime": "123", "group": {"group_country": "us", "group_city": "Aldton"}}',   # mtime mistyped
    b'{"bad',
    b'',
    None,
    b'null',
    b'[]',
    b'42',
    b'{}',
    b' {"group": {"group_country": "fr"}} \r\n',
    b'{"group": {"group_country": "fr"}} x',
    b"{'group': {'group_country': 'fr'}}",
    b'\xef\xbb\xbf{"group": {"group_country": "fr"}}',
    b'{"group": {"group_country": "f\xff"}}',
    b'1,2]',
    b'{"group": {"group_country": "fr"}, "x": NaN}',
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    n = len(VALUES)
    log = pa.table({
        "key": pa.array([None] * n, pa.binary()),
        "value": pa.array(VALUES, pa.binary()),
        "topic": ["rsvp-feed"] * n,
        "partition": pa.array([i % 3 for i in range(n)], pa.int32()),
        "offset": pa.array(range(100, 100 + n), pa.int64()),
        "timestamp": pa.array([datetime(2026, 5, 15, 8, 0, tzinfo=UTC)] * n, pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * n, pa.int32()),
    })
    pq.write_table(log, folder / "rsvp_log.parquet")
    states = pa.table({"code": ["NY", "CA", "NY", "WI"], "name": ["New York", "California", "New York", None]})
    pq.write_table(states, folder / "us_states.parquet")
    lines = ['{"a": 1}', "", "  ", "{not JSON", "[1]"]  # made up for the test
    feed = pa.table({"path": ["f"] * len(lines), "line_no": pa.array(range(1, len(lines) + 1), pa.int64()), "line": lines})
    pq.write_table(feed, folder / "feed_lines.parquet")
    text, time = pa.string(), pa.timestamp("us", tz="UTC")
    kinds = {"event_id": text, "event_name": text, "event_time": time, "topics": text, "group_name": text, "country": text, "city": text, "write_time": time}
    exported = {"event_id": "old", "event_name": "Exported", "write_time": datetime(2026, 5, 1, tzinfo=UTC)}
    pq.write_table(pa.table({c: pa.array([exported.get(c)], kind) for c, kind in kinds.items()}), folder / "event_snapshot.parquet")
    return str(folder)


def rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_statuses(spark, tables):
    got = {r.offset: r.status for r in jobs.validate_log_records(spark, tables).collect()}
    statuses = [got[100 + i] for i in range(len(VALUES))]
    assert statuses[14:] == ["valid", "rejected", "empty", "empty", "not_object", "not_object", "not_object",
                             "valid", "valid", "rejected", "rejected", "rejected", "rejected", "rejected", "rejected"]
    assert statuses == [B.status(v) for v in VALUES]


def test_country_report_edges(spark, tables):
    got = rows(jobs.report_country_counts(spark, tables))
    # us: rows 2-6, the redelivery of 4, 11 and both e2 rows; gb: 7 and 8 (upper second); null: 10
    assert got == Counter({("us", 9): 1, ("gb", 2): 1, (None, 1): 1})


def test_state_report(spark, tables):
    assert rows(jobs.report_state_groups(spark, tables)) == Counter({("New York", ("Alpha", "Alpha Renamed")): 1})


def test_top_topics_ties_and_nulls(spark, tables):
    got = rows(jobs.report_top_topics(spark, tables))
    assert got == Counter({("us", "Python", 7): 1, ("gb", "Fit", 1): 1, (None, None, 2): 1})


def test_documents(spark, tables):
    docs = {r.report: r for r in jobs.hourly_reports(spark, tables).collect()}
    assert json.loads(docs["query1"].statistics) == [{"gb": 2}, {"null": 1}, {"us": 9}]
    assert json.loads(docs["query3"].statistics) == [{"gb": {"Fit": 1}}, {"null": {"null": 2}}, {"us": {"Python": 7}}]
    assert (docs["query2"].time_start, docs["query2"].time_end) == (6, 9)


def test_latest_rows_win(spark, tables):
    details = {r.event_id: r for r in jobs.table_event_details(spark, tables).collect()}
    assert details["e1"].event_name == "Talk"        # rsvp 9 at 09:00:01 is the latest for e1
    assert details["e1"].topics is None
    assert details["e2"].event_name == "Talk v3"     # same version: the higher payload wins
    assert None not in details
    cities = rows(jobs.table_cities_groups(spark, tables))
    assert ("Aldton", 3_000_000_000, "Alpha") in cities
    assert ("Aldton", 1, "Alpha") in cities


def test_topic_functions(spark, tables):
    got = {r.offset: (r.topic_names, r.topics) for r in jobs.record_topics(spark, tables).collect()}
    assert got[104] == ([], "")
    assert got[105] == (["A;B", None], "A;B")
    assert got[108] == (None, None)
    events = {r.event_id: r.topics for r in stream_jobs.lookup_event(spark, tables, event_ids=["e1", "e2", "nope"]).collect()}
    assert events == {"e1": None, "e2": ["Data", "Python"]}   # e1's latest record has no topic list


def test_times(spark, tables):
    t = {r.offset: r.rsvp_time for r in jobs.rsvp_times(spark, tables).collect()}
    assert t[100].replace(tzinfo=UTC) == datetime(2026, 5, 15, 3, tzinfo=UTC)
    assert t[114] is None
    e = {r.offset: r.event_time for r in jobs.event_times(spark, tables).collect()}
    assert e[111].year == 1970


def test_states_with_repeats_and_null_names(spark, tables):
    joined = rows(jobs.join_states(spark, tables))
    assert joined[(0, 100, "NY", "New York")] == 2   # a states line listed twice doubles the rows


def test_landed_hourly_job_equals_log_job(spark, data_root):
    import os

    tables = os.path.join(data_root, "sf0.01")
    expected = rows(jobs.hourly_reports(spark, tables))
    assert rows(stream_jobs.hourly_reports_from_landed(spark, tables)) == expected
    assert rows(stream_jobs.hourly_reports_from_landed(spark, tables)) == expected  # nothing lands twice


def test_a_lookup_reads_one_bucket(spark, tables):
    plan = stream_jobs.lookup_event(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and re.search(r"PartitionFilters: \[isnotnull\(bucket#\d+\), \(bucket#\d+ = \d+\)\]", plan), plan


def test_lookup_by_a_frame_of_keys(spark, tables):
    table = jobs.table_event_details(spark, tables)
    ids = table.select("event_id")
    assert rows(lookups.events(table, ids)) == rows(lookups.events(table, [r.event_id for r in ids.collect()]))


def test_documents_may_exceed_the_size_of_a_variant(spark):
    long = F.concat(F.lit('[{"NY":"'), F.repeat(F.lit("x"), 130 << 20), F.lit('"}]'))
    body = spark.range(1).select(document_json(F.lit(3), F.lit(9), long).alias("body"))
    size, start = body.select(F.length("body"), F.substring("body", 1, 60)).first()
    assert size > 130 << 20 and start.startswith('{"time_start":3,"time_end":9,"statistics":[{"NY":"x')


def test_hourly_job_stores_documents_served_back(spark, tables, tmp_path):
    from rsvpflow.sinks.generations import read_current

    store = str(tmp_path / "store")
    jobs.hourly_reports(spark, tables, as_of="2026-05-15T03:00:00Z", store=store).collect()
    docs = {r.report: r for r in jobs.hourly_reports(spark, tables, store=store).collect()}
    found = [r for n in ("query1.json", "query2.json", "query3.json") for r in read_current(spark, f"{store}/{n}").collect()]
    assert len(found) == 3
    served = {r.name: json.loads(r.body) for r in found}
    for name, doc in served.items():
        row = docs[name.removesuffix(".json")]
        assert doc == {"time_start": row.time_start, "time_end": row.time_end, "statistics": json.loads(row.statistics)}


def test_report_history_shapes(spark, tmp_path):
    from rsvpflow.plans.history import report_history

    # Stored report bodies made up for the test, including odd shapes.
    bodies = [
        ("query2.json", '{"time_start": 9, "time_end": 12, "statistics": [{"Ohio": []}, {"Utah": ["a", null]}, {"x": 1, "y": 2}, 7]}'),
        ("query1.json", '{"time_start": 9, "time_end": 12, "statistics": [{"null": 3}, {"us": "4"}]}'),
        ("query3.json", '{"time_start": 23, "time_end": 5, "statistics": [{"us": {"Data": 2}}, {"gb": {}}]}'),
        ("query1.json", '{"time_start": 9.0, "time_end": 12, "statistics": []}'),
        ("query1.json", '{"time_start": 9, "time_end": 12, "statistics": [{"us": 1}'),
    ]
    df = spark.createDataFrame([(n, datetime(2026, 5, 14, i, tzinfo=UTC), b) for i, (n, b) in enumerate(bodies)],
                               "name string, written_at timestamp, body string")
    got, aside = report_history(df)
    got = [(r["name"], r["entry"], r["topic"], r["count"], r["groups"]) for r in got.collect()]
    assert sorted(got, key=str) == sorted([
        ("query2.json", "Ohio", None, None, []), ("query2.json", "Utah", None, None, ["a", None]),
        ("query2.json", None, None, None, None), ("query2.json", None, None, None, None),
        ("query1.json", "null", None, 3, None), ("query1.json", "us", None, None, None),
        ("query3.json", "us", "Data", 2, None), ("query3.json", "gb", None, None, None),
    ], key=str)
    assert aside.count() == 2


def test_publish_and_json_states(spark, tmp_path):
    from rsvpflow.sinks.log import append_to_log, publishable_lines
    from rsvpflow.sources.log import read_log
    from rsvpflow.sources.states import read_states

    # Feed lines and states made up for the test.
    lines = spark.createDataFrame(
        [("f", 1, '{"a": 1}\r'), ("f", 2, ""), ("f", 3, " \t"), ("f", 4, "[1, 2]"), ("f", 5, '{"b": "é"}')],
        "path string, line_no bigint, line string")
    target = str(tmp_path / "log")
    for _ in range(2):  # the second run adds nothing
        append_to_log(publishable_lines(lines), target)
    published = read_log(spark, target)
    found = sorted((r.offset, bytes(r.value).decode("utf-8")) for r in published.collect())
    assert found == [(0, '{"a": 1}'), (1, '[1, 2]'), (2, '{"b": "\\u00E9"}')]
    assert all(r.key is None for r in published.collect())
    states_file = tmp_path / "states.json"
    states_file.write_text('{"code": "NY", "name": "New York"}\n{"code": "CA", "name": "California"}\n')
    got = sorted(tuple(r) for r in read_states(spark, str(states_file), format="json").collect())
    assert got == [("CA", "California"), ("NY", "New York")]


def test_a_time_on_the_hour_is_in_one_open_window_fewer(spark):
    from rsvpflow.functions.time import rsvp_time, window_ends, window_time

    times = spark.sql("SELECT timestamp'2026-05-15 06:00:00' AS t UNION ALL SELECT timestamp'2026-05-15 06:00:01'")
    for t in (F.col("t"), window_time(F.col("t"))):
        ends = {r.t.second: [h.hour for h in r.e] for r in times.select("t", window_ends(t, 3, False).alias("e")).collect()}
        assert ends == {0: [7, 8], 1: [7, 8, 9]}
    extremes = spark.createDataFrame([(-(2**63),), (2**63 - 1,), (9223372036854775,)], "m long")
    assert [r.t for r in extremes.select(rsvp_time(F.col("m")).alias("t")).collect()] == [None] * 3


def test_published_lines_are_ascii_and_the_same_json(spark):
    from rsvpflow.sinks.log import publishable_lines

    # Feed lines made up for the test.
    lines = ['{"a": "é \\"q\\" \\\\ \\u00e9 👍"}', '{"b":1}', '{"c":\t"ß"}']
    got = publishable_lines(spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "path string, line_no long, line string"))
    for row in got.collect():
        assert row.value.isascii() and json.loads(row.value) == json.loads(lines[row.line_no])


def test_writing_jobs_store_what_they_set_aside(spark, tables):
    from rsvpflow.session import job_dir
    from rsvpflow.sinks.generations import read_current

    published = [rows(jobs.feed_to_log(spark, tables)) for _ in range(2)]
    assert published[0] == published[1] == Counter({("f", 1, '{"a": 1}'): 1, ("f", 5, "[1]"): 1})
    assert rows(read_current(spark, job_dir(spark, "feed-to-log", tables) + "/rejected")) == Counter({("f", 3, "  "): 1, ("f", 4, "{not JSON"): 1})
    merged = jobs.merge_event_snapshot(spark, tables)
    assert read_current(spark, job_dir(spark, "event-table", tables)).count() == merged.count()


def test_wrongly_typed_text_fields_are_null(spark):
    from rsvpflow.operators.parse import records

    # Records made up for the test.
    values = [
        '{"event": {"event_id": 123, "event_name": {"a": 1}}, "group": {"group_country": true, "group_city": "X", "group_topics": [{"topic_name": "a"}, 7, {"topic_name": 5}]}}',
        '{"event": 5, "group": {"group_topics": "x"}}',
        '{"group": {"group_city": "Old", "group_city": "New", "group_topics": [{"topic_name": "a", "topic_name": "b"}, {"topic_name": "c"}]}}',
    ]
    log = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset long, value binary")
    first, second, third = records(log).orderBy("offset").collect()
    assert (third.group.group_city, [t.topic_name for t in third.group.group_topics]) == ("New", ["b", "c"])
    assert (first.event.event_id, first.event.event_name, first.group.group_country, first.group.group_city) == (None, None, None, "X")
    assert [t and t.topic_name for t in first.group.group_topics] == ["a", None, None]
    assert second.event is None and second.group.group_topics is None
