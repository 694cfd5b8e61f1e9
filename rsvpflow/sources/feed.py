"""Captured feed lines: the producer's input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_LINE_DDL = "path STRING, line_no BIGINT, line STRING"


def read_feed_lines(spark: SparkSession, path: str, *, format: str = "parquet", stream: bool = False,
                    options: dict[str, str] | None = None) -> DataFrame:
    """Captured lines: ``path``, ``line_no`` and ``line``. With ``stream``, files of lines that
    appear later are picked up too, each once."""
    reader = spark.readStream.schema(FEED_LINE_DDL) if stream else spark.read
    return reader.format(format).options(**(options or {})).load(path).select("path", "line_no", "line")
