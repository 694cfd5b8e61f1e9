"""Starting streaming queries on a trigger, with a stable checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

DEFAULT_TRIGGER = "1 minute"


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    name: str | None = None,
    path: str | None = None,
) -> StreamingQuery:
    """Start ``writer`` with its checkpoint at ``checkpoint``.

    ``trigger`` is a processing-time interval (one minute by default); ``None`` processes
    everything available now and stops, which is how a backlog is caught up or a test runs.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start(path) if path else writer.start()


def stream_id(batch: DataFrame) -> str:
    """Inside foreachBatch: the id of the running stream, kept in its checkpoint. Batch ids count
    from 0 again in a new checkpoint, and only this id tells the two streams apart."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its failure if it had one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
