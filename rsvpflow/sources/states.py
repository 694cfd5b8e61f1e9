"""The states dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_states(spark: SparkSession, path: str, *, format: str = "parquet") -> DataFrame:
    """States as ``code`` and ``state_name``, unchanged: repeated lines stay, nothing is
    trimmed or recased. JSON files (one object per line) load with ``format='json'``."""
    return spark.read.format(format).load(path).select("code", "name").withColumnRenamed("name", "state_name")
