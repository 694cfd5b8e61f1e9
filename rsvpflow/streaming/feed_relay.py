"""The producer as a stream: relay each newly captured feed line to the log.

JSON lines go to the log, lines that are neither empty nor JSON are set aside, empty keep-alive lines are
skipped. The log files get full log records, each line once: what a replayed micro-batch has already
appended is left out. A line repeated in the files is published once per occurrence. Publishing to Kafka
instead is at-least-once (Spark's Kafka sink).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rsvpflow.sinks.log import append_to_log, kafka_records, publishable_lines, rejected_lines
from rsvpflow.streaming.runner import DEFAULT_TRIGGER, start


def start_feed_relay(
    lines: DataFrame,
    out_root: str,
    checkpoint_root: str,
    trigger: str | None = DEFAULT_TRIGGER,
    kafka_options: dict[str, str] | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the relay of a stream of lines; returns the publishing query and the set-aside query.

    Without ``kafka_options``, the log lies in files under ``<out_root>/log``.
    """
    published = publishable_lines(lines)
    if kafka_options:
        writer = kafka_records(published).writeStream.format("kafka").options(**kafka_options)
    else:
        writer = published.writeStream.foreachBatch(lambda batch, _: append_to_log(batch, f"{out_root}/log"))
    publish = start(writer, f"{checkpoint_root}/published", trigger)
    aside = start(rejected_lines(lines).writeStream.format("parquet").outputMode("append"),
                  f"{checkpoint_root}/rejected", trigger, path=f"{out_root}/rejected")
    return publish, aside
