"""Stored report documents: rows (name, written_at, body)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_report_files(spark: SparkSession, path: str, *, format: str = "parquet") -> DataFrame:
    return spark.read.format(format).load(path).select("name", "written_at", "body")
