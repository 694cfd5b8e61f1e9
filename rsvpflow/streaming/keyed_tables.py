"""Keeping the four keyed tables current from the log stream.

Each micro-batch is reduced to its latest row per key (with the version that won) and appended
under ``<root>/<table>/stream=<id>/batch_id=<n>``. Readers reduce all stored rows again with the same
maximum. Because that reduction ignores order and duplicates, a record that arrives late never
overwrites a newer one, a redelivery changes nothing, and a micro-batch replayed after a crash
only appends rows that are already there.

Every ``COMPACT_EVERY`` micro-batches the stored rows are reduced to a new base, dealt into buckets by the
key that lookups ask for. So a lookup reads one bucket and the few micro-batches since.

One list of changes covers all tables: a micro-batch or a base counts once its line is there, which is
written last. Readers of several tables thus see them after the same micro-batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rsvpflow.operators import keyed
from rsvpflow.operators.parse import records
from rsvpflow.operators.projections import (
    CITY_GROUP_FIELDS,
    EVENT_CITY_FIELDS,
    EVENT_DETAIL_FIELDS,
    EVENT_DETAIL_PAYLOAD,
    GROUP_EVENT_FIELDS,
    VERSION_FIELDS,
)
from rsvpflow.streaming.runner import DEFAULT_TRIGGER, start, stream_id

#: Micro-batches between two compactions: an hour's, on the default trigger.
COMPACT_EVERY = 60
TABLES = ("event_cities", "event_details", "cities_groups", "groups_events")

# Per table: the RSVP fields it reads, how a batch is reduced, and how stored rows are read.
_FIELDS: dict[str, tuple[str, ...]] = {
    "event_cities": EVENT_CITY_FIELDS,
    "event_details": (*EVENT_DETAIL_FIELDS, *VERSION_FIELDS),
    "cities_groups": (*CITY_GROUP_FIELDS, *VERSION_FIELDS),
    "groups_events": (*GROUP_EVENT_FIELDS, *VERSION_FIELDS),
}

_REDUCE: dict[str, Callable[[DataFrame], DataFrame]] = {
    "event_cities": keyed.event_cities,
    "event_details": lambda r: keyed.event_details(r, keep_version=True),
    "cities_groups": lambda r: keyed.cities_groups(r, keep_version=True),
    "groups_events": lambda r: keyed.groups_events(r, keep_version=True),
}


#: The key that each table's lookup asks for, and its type.
LOOKUP_KEYS = {
    "event_cities": ("country", "string"),
    "event_details": ("event_id", "string"),
    "cities_groups": ("city_name", "string"),
    "groups_events": ("group_id", "long"),
}
BUCKETS = 64
CHANGES_DDL = "stream STRING, batch_id BIGINT, base STRING, number INT, upto MAP<STRING, BIGINT>"


def fields_for(tables: Sequence[str]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(f for t in tables for f in _FIELDS[t]))


def bucket_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def start_keyed_tables(
    log_stream: DataFrame,
    root: str,
    checkpoint: str,
    tables: Sequence[str] = TABLES,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """One parse of the log stream keeps ``tables`` current under ``root``.

    Give each separately started table (or set of tables) its own ``root`` and ``checkpoint``.
    """
    parsed = records(log_stream, fields_for(tables), keep=())

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, root, tables)

    return start(parsed.writeStream.foreachBatch(write), checkpoint, trigger)


def upsert_batch(records: DataFrame, batch_id: int, root: str, tables: Sequence[str]) -> None:
    """Append each table's reduction of one micro-batch of parsed records."""
    spark, stream = records.sparkSession, stream_id(records)
    records.persist()
    try:
        for table in tables:
            _REDUCE[table](records).write.mode("append").parquet(_batch_path(root, table, stream, batch_id))
    finally:
        records.unpersist()
    _append_change(spark, root, (stream, batch_id, None, None, None))
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        compact(spark, root, tables)


def _batch_path(root: str, table: str, stream: str, batch_id: int) -> str:
    return f"{root}/{table}/stream={stream}/batch_id={batch_id}"


def _append_change(spark: SparkSession, root: str, change: tuple) -> None:
    spark.createDataFrame([change], CHANGES_DDL).coalesce(1).write.mode("append").parquet(f"{root}/changes")


@dataclass(frozen=True)
class State:
    """What readers see at one moment: the newest base, what it covers, and the micro-batches since."""

    base: str | None
    number: int
    upto: dict[str, int]
    batches: tuple[tuple[str, int], ...]


def current_state(spark: SparkSession, root: str) -> State:
    changes = spark.read.schema(CHANGES_DDL).parquet(f"{root}/changes")
    newest = changes.where("base is not null").orderBy(F.desc("number")).first()
    base, number, upto = (newest.base, newest.number, newest.upto) if newest else (None, 0, {})
    since = changes.where(F.col("base").isNull())
    for stream, last in upto.items():
        since = since.where(~((F.col("stream") == stream) & (F.col("batch_id") <= last)))
    return State(base, number, upto, tuple(sorted(map(tuple, since.select("stream", "batch_id").distinct().collect()))))


def stored_rows(spark: SparkSession, root: str, table: str, state: State, keys: Iterable | None = None) -> DataFrame:
    """Rows a reader must reduce; with lookup ``keys``, only their buckets of the base are read."""
    column, kind = LOOKUP_KEYS[table]
    parts = []
    if state.base:
        base = spark.read.parquet(f"{root}/bases/{state.base}/{table}")
        if keys is not None:
            base = base.where(F.col("bucket").isin([bucket_of(F.lit(k).cast(kind)) for k in keys]))
        parts.append(base.drop("bucket"))
    if state.batches:
        parts.append(spark.read.parquet(*[_batch_path(root, table, *b) for b in state.batches]))
    rows = reduce(DataFrame.unionByName, parts)
    return rows if keys is None else rows.where(F.col(column).isin(list(keys)))


def _reduce(table: str, stored: DataFrame, keep_version: bool) -> DataFrame:
    if table == "event_cities":
        return stored.select(*keyed.EVENT_CITIES_KEYS).distinct()
    keys, payload = {
        "event_details": (keyed.EVENT_DETAILS_KEYS, EVENT_DETAIL_PAYLOAD),
        "cities_groups": (keyed.CITIES_GROUPS_KEYS, keyed.CITIES_GROUPS_PAYLOAD),
        "groups_events": (keyed.GROUPS_EVENTS_KEYS, EVENT_DETAIL_PAYLOAD),
    }[table]
    version_fields = [f.name for f in stored.schema[keyed.VERSION].dataType.fields]
    flat = stored.select(*keys, *payload, *[F.col(keyed.VERSION).getField(v).alias(v) for v in version_fields])
    return keyed.latest_per_key(flat, keys, payload, version_fields, keep_version=keep_version)


def read_table(spark: SparkSession, root: str, table: str, keys: Iterable | None = None, state: State | None = None) -> DataFrame:
    """The current contents of a stored keyed table, or only the rows of some lookup ``keys``.

    Pass the same ``state`` to see several tables after the same micro-batch.
    """
    if table not in TABLES:
        raise ValueError(f"unknown keyed table {table!r}")
    return _reduce(table, stored_rows(spark, root, table, state or current_state(spark, root), keys), keep_version=False)


def compact(spark: SparkSession, root: str, tables: Sequence[str] = TABLES) -> None:
    """Reduce everything stored to a new base, unless nothing was added since the last one.

    The base's line in the list of changes is written last, so readers switch to it once it is whole. It
    says what each stream has in it, so rows of other streams, or of a new checkpoint that counts from 0
    again, are still read. One stream at a time may compact. Nothing is deleted; folders that are no longer
    read can be removed by the tables' owner.
    """
    state, base = current_state(spark, root), uuid.uuid4().hex
    if not state.batches:
        return
    for table in tables:
        rows = _reduce(table, stored_rows(spark, root, table, state), keep_version=True)
        bucketed = rows.withColumn("bucket", bucket_of(F.col(LOOKUP_KEYS[table][0]))).hint("rebalance", "bucket")
        bucketed.write.partitionBy("bucket").parquet(f"{root}/bases/{base}/{table}")
    upto = dict(state.upto)
    for stream, batch_id in state.batches:
        upto[stream] = max(batch_id, upto.get(stream, -1))
    _append_change(spark, root, (None, None, base, state.number + 1, upto))
