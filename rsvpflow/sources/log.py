"""The RSVP log: bounded and unbounded reads, from Kafka or from stored log files.

A stored log has the columns a Kafka source produces (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``), so every operator downstream works
the same on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rsvpflow.schema import LOG_DDL


def read_log(
    spark: SparkSession,
    path: str | None = None,
    *,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Everything the log holds. With ``format='kafka'``, ``options`` carry
    ``kafka.bootstrap.servers`` and ``subscribe``; the read runs from the earliest to the latest
    offset of every partition."""
    opts = dict(options or {})
    if format == "kafka":
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest", **opts}
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.format(format).options(**opts).load(path)


def read_log_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The log as a stream, from the earliest offset of every partition.

    For Kafka, ``options`` carry the bootstrap servers and topic. For a folder of log files,
    each new file is read once; ``max_files_per_trigger`` bounds a micro-batch.
    """
    opts = dict(options or {})
    if format == "kafka":
        opts = {"startingOffsets": "earliest", **opts}
        return spark.readStream.format("kafka").options(**opts).load()
    if max_files_per_trigger is not None:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return spark.readStream.format(format).schema(LOG_DDL).options(**opts).load(path)
