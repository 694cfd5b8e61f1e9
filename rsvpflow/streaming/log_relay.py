"""The log read as a stream from its earliest offset and stored, decoded to text or parsed.

The rows go to a Parquet file sink, which commits each micro-batch through its metadata log: after
stops, restarts and replays every log row appears exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rsvpflow.operators.landing import LANDED_HOUR, landed_records
from rsvpflow.operators.parse import decode_log
from rsvpflow.streaming.runner import DEFAULT_TRIGGER, start


def start_log_copy(log_stream: DataFrame, out: str, checkpoint: str,
                   trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Stream the decoded log (partition, offset, log_time, value) into ``out``."""
    return start(decode_log(log_stream).writeStream.format("parquet").outputMode("append"),
                 checkpoint, trigger, path=out)


def start_landing(log_stream: DataFrame, out: str, checkpoint: str,
                  trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Parse each log row once and store the records under ``out``, one folder per RSVP hour.

    Nothing is shuffled: a log is roughly in order of time, so a task writes to few hours.
    """
    writer = landed_records(log_stream).writeStream.format("parquet").partitionBy(LANDED_HOUR)
    return start(writer.outputMode("append"), checkpoint, trigger, path=out)


def read_log_copy(spark: SparkSession, out: str) -> DataFrame:
    """The committed rows of a log copy (uncommitted files are ignored)."""
    return spark.read.parquet(out)
