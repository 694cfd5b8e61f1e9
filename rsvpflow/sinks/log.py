"""Publishing feed lines to the RSVP log, as the producer does.

Empty lines are keep-alives and are skipped. Every other line must be one JSON text; lines that
are not are set aside with their path, line number and text, and publishing carries on. Each
JSON line is published without the whitespace around it and with non-ASCII characters escaped, once
per occurrence: repeated lines are not deduplicated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.functions.json_text import feed_line_status, strip_json_whitespace
from rsvpflow.functions.time import to_utc
from rsvpflow.operators.filters import retained
from rsvpflow.operators.ranks import rank_within
from rsvpflow.schema import LOG_DDL

TOPIC = "rsvp-feed"
#: Partitions of a log that has no records yet.
NEW_PARTITIONS = 3
PUBLISHED_LOG_DDL = f"{LOG_DDL}, path STRING, line_no BIGINT"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``status``: skipped, valid or rejected."""
    return lines.withColumn("status", feed_line_status(F.col("line")))


def escape_non_ascii(text: Column) -> Column:
    """JSON text with every non-ASCII character as a ``\\uXXXX`` escape.

    The text is written as a JSON string, which escapes them, and taken out of it again. White space
    other than spaces can only stand between tokens and becomes spaces first.
    """
    plain = F.translate(text, "\t\r\n", "   ")
    quoted = F.to_json(F.struct(plain.alias("v")), {"writeNonAsciiCharacterAsCodePoint": "true"})
    inner = F.substring(quoted, F.lit(7), F.length(quoted) - 8)
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.regexp_replace(inner, r'\\(["\\])', "$1")).otherwise(text)


def publishable_lines(lines: DataFrame) -> DataFrame:
    """path, line_no and value (the JSON text) for every JSON line."""
    classified = classify_lines(lines)
    return classified.where(F.col("status") == "valid").select(
        "path", "line_no", escape_non_ascii(strip_json_whitespace(F.col("line"))).alias("value")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """path, line_no and line of every line that is neither empty nor JSON."""
    classified = classify_lines(lines)
    return classified.where(F.col("status") == "rejected").select("path", "line_no", "line")


def publish_to_kafka(published: DataFrame, options: dict[str, str]) -> None:
    """Send lines to a Kafka topic (``options`` carry the servers and ``topic``): no key, the value as UTF-8."""
    kafka_records(published).write.format("kafka").options(**options).save()


def kafka_records(published: DataFrame) -> DataFrame:
    return published.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))


def next_log_records(published: DataFrame, log: DataFrame, appended_at: Column, topic: str = TOPIC) -> DataFrame:
    """``published`` lines as the log's next records, with the ``path`` and ``line_no`` they came from.

    Lines of one path go to one of the log's partitions, in their order; a new log has three. In each
    partition, offsets follow the highest one of ``log`` without gaps, from 0 if there is none.
    """
    last = {r.partition: r.last for r in log.groupBy("partition").agg(F.max("offset").alias("last")).collect()}
    last = last or dict.fromkeys(range(NEW_PARTITIONS), -1)
    ends = F.array(*[F.struct(F.lit(p).cast("int").alias("partition"), F.lit(o).cast("long").alias("last")) for p, o in sorted(last.items())])
    dealt = published.withColumn("_end", ends[F.pmod(F.xxhash64("path"), F.lit(len(last))).cast("int")]).select("path", "line_no", "value", "_end.*")
    return rank_within(dealt, ["partition"], ["path", "line_no"], "_rank").select(
        F.lit(None).cast("binary").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        (F.col("last") + F.col("_rank")).alias("offset"),
        appended_at.cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
        "path",
        "line_no",
    )


def append_to_log(published: DataFrame, path: str) -> None:
    """Append lines to the log files at ``path``, which ``read_log`` and ``read_log_stream`` read.

    A line that the log already has, by path and line number, is not appended again, so a repeated or
    resumed run adds only what is missing. One writer at a time may append.
    """
    spark = published.sparkSession
    spark.createDataFrame([], PUBLISHED_LOG_DDL).write.mode("ignore").parquet(path)
    log = spark.read.schema(PUBLISHED_LOG_DDL).parquet(path)
    new = published.join(log.select("path", "line_no"), ["path", "line_no"], "left_anti")
    next_log_records(new, log, F.current_timestamp()).write.mode("append").parquet(path)


def published_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``line_no`` and ``value`` of every line in the log files at ``path``."""
    log = spark.read.schema(PUBLISHED_LOG_DDL).parquet(path)
    return log.select("path", "line_no", F.col("value").cast("string").alias("value"))


def maintained_log(log: DataFrame, published: DataFrame, as_of: datetime | str) -> DataFrame:
    """The log at ``as_of``: its records and those of the ``published`` lines it lacks, appended at that
    time, without what is past the retention. ``log`` may have path and line_no from an earlier run."""
    known = log.withColumns({c: F.lit(None).cast(kind) for c, kind in (("path", "string"), ("line_no", "long")) if c not in log.columns})
    new = published.join(known.where("path is not null").select("path", "line_no"), ["path", "line_no"], "left_anti")
    return retained(known.unionByName(next_log_records(new, known, F.lit(to_utc(as_of)))), as_of)
