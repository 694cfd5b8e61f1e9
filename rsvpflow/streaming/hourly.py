"""The three reports for every hourly window, kept by a streaming job.

Each micro-batch is aggregated by the times that share their windows and appended as partial results:
country counts, names per state, topic counts. Then the windows that hold any of the batch's records are
computed again from the partial results of their hours, and stored as newer versions of their rows; all
other windows are left alone. No streaming state is held, so every record counts however late it arrives.

A micro-batch replayed after a failure stores its partial results twice under the same stream and batch
id; they are read once, so its windows get the same rows again. Batch ids count from 0 in every
checkpoint; the stream's own id keeps them apart.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rsvpflow.functions.time import epoch_hours, window_ends
from rsvpflow.operators.parse import records
from rsvpflow.plans.hourly import (
    country_counts_by_hour,
    country_partials,
    documents_by_hour,
    hours_with_rows,
    state_groups_by_hour,
    state_partials,
    timed,
    top_topics_by_hour,
    topic_partials,
)
from rsvpflow.plans.reports import COUNTRY_FIELDS, COUNTRY_HOURS, STATE_FIELDS, STATE_HOURS, TOPIC_FIELDS, TOPIC_HOURS
from rsvpflow.streaming.runner import DEFAULT_TRIGGER, start, stream_id

FIELDS = {"country_counts": COUNTRY_FIELDS, "state_groups": STATE_FIELDS, "topic_counts": TOPIC_FIELDS}
PARTS = tuple(FIELDS)
WINDOWS = {"country_counts": country_counts_by_hour, "state_groups": state_groups_by_hour, "topic_counts": top_topics_by_hour}
LONGEST = max(COUNTRY_HOURS, STATE_HOURS, TOPIC_HOURS)


def start_hourly(log_stream: DataFrame, states: DataFrame, root: str, checkpoint: str,
                 parts: Sequence[str] = PARTS, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep the windows of the reports named in ``parts`` under ``root``; one parse feeds them all.

    With all three, the report documents of each window are stored too. One stream at a time may write
    under a root.
    """
    parsed = records(log_stream, tuple(dict.fromkeys(f for p in parts for f in FIELDS[p])), keep=())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        made = {
            "country_counts": lambda: country_partials(batch),
            "state_groups": lambda: state_partials(batch, states),
            "topic_counts": lambda: topic_partials(batch),
        }
        try:
            touched = touched_windows(batch)
            if touched:
                for part in parts:
                    rows = made[part]().withColumns({"stream": F.lit(stream_id(batch)), "batch_id": F.lit(batch_id)})
                    _append_by_day(rows, "at", f"{root}/partial/{part}")
                store_windows(batch.sparkSession, root, parts, touched)
        finally:
            batch.unpersist()

    return start(parsed.writeStream.foreachBatch(write), checkpoint, trigger)


def touched_windows(batch: DataFrame) -> list[int]:
    """The ends of all windows that hold records of the batch, in hours since 1970: a few for each hour."""
    # Closed windows hold every time that open ones do.
    ends = timed(batch).select("at").distinct().select(F.explode(window_ends(F.col("at"), LONGEST, True)).alias("end"))
    return sorted(r[0] for r in ends.select(epoch_hours(F.col("end"))).distinct().collect())


def store_windows(spark: SparkSession, root: str, parts: Sequence[str], touched: list[int]) -> None:
    """Compute these windows from the stored partial results and store them as their newest version."""

    def windows(t: Column, hours: int, include_end: bool) -> Column:
        return F.filter(window_ends(t, hours, include_end), lambda end: epoch_hours(end).isin(touched))

    hours = {end - back for end in touched for back in range(LONGEST + 1)}
    days = sorted({hour // 24 for hour in hours})
    version = time.time_ns()
    for part in parts:
        partial = spark.read.parquet(f"{root}/partial/{part}").where(F.col("day").isin(days)).drop("day")
        once = partial.dropDuplicates([c for c in partial.columns if c != "count"])
        _append_by_day(WINDOWS[part](once, windows).withColumn("version", F.lit(version)), "window_end", f"{root}/windows/{part}")
    if set(parts) == set(PARTS):
        made = [spark.read.parquet(f"{root}/windows/{part}").where(F.col("day").isin(days) & (F.col("version") == version)) for part in PARTS]
        docs = documents_by_hour(*made, hours_with_rows(*made)).withColumn("version", F.lit(version))
        _append_by_day(docs, "upper", f"{root}/windows/documents")


def _append_by_day(rows: DataFrame, time_col: str, path: str) -> None:
    """Append rows in one folder per UTC day, in as few files as their size allows."""
    placed = rows.withColumn("day", F.floor(epoch_hours(F.col(time_col)) / 24))
    placed.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def read_windows(spark: SparkSession, root: str, part: str) -> DataFrame:
    """The stored rows of every window, each in its newest version. ``part`` is a report or "documents"."""
    stored, end = spark.read.parquet(f"{root}/windows/{part}"), "upper" if part == "documents" else "window_end"
    newest = stored.groupBy(end).agg(F.max("version").alias("version"))
    current = stored.join(F.broadcast(newest), [end, "version"], "left_semi")
    return current.select([c for c in stored.columns if c not in ("day", "version")])
