"""The stream job started against an event table that already holds rows.

The stored table's rows are written once as merge candidates (versioned by ``write_time``);
each micro-batch then appends the log's latest row per event (versioned by its ``mtime``). The
current table is the per-event maximum over all candidates, so the log wins only with a newer
(or equal) version, and replays or restarts change nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rsvpflow.operators import keyed
from rsvpflow.operators.merge import log_candidates, reduce_candidates, snapshot_candidates
from rsvpflow.operators.parse import records
from rsvpflow.operators.projections import EVENT_DETAIL_FIELDS, VERSION_FIELDS
from rsvpflow.streaming.runner import DEFAULT_TRIGGER, start, stream_id

def candidates_path(root: str) -> str:
    return f"{root.rstrip('/')}/candidates"


def start_snapshot_merge(
    log_stream: DataFrame,
    snapshot: DataFrame,
    root: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Seed ``root`` with ``snapshot`` and keep it merged with the log stream."""
    seed = f"{candidates_path(root)}/stream=seed"
    try:
        snapshot.sparkSession.read.parquet(f"{seed}/_SUCCESS")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            snapshot_candidates(snapshot).write.mode("overwrite").parquet(seed)
    parsed = records(log_stream, (*EVENT_DETAIL_FIELDS, *VERSION_FIELDS), keep=())

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = keyed.event_details(batch, keep_version=True)
        log_candidates(latest).write.mode("append").parquet(f"{candidates_path(root)}/stream={stream_id(batch)}")

    return start(parsed.writeStream.foreachBatch(write), checkpoint, trigger)


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """The current merged event table."""
    return reduce_candidates(spark.read.parquet(candidates_path(root)).drop("stream"))
