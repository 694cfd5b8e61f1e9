"""Tables that are replaced as a whole: readers see the old table or the new one, never a mix.

Each version is written to a folder of its own. A marker row written after it makes it current.
Nothing is deleted; versions that are no longer current can be removed by the table's owner.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(rows: DataFrame, root: str, partition_by: str | None = None) -> DataFrame:
    """Write rows as the current version of the table at root and return them as stored."""
    spark, version = rows.sparkSession, uuid.uuid4().hex
    rows.write.parquet(f"{root}/versions/{version}", partitionBy=partition_by)
    marker = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("written_at"))
    marker.coalesce(1).write.mode("append").parquet(f"{root}/current")
    return spark.read.parquet(f"{root}/versions/{version}")


def read_current(spark: SparkSession, root: str, missing_ok: bool = False) -> DataFrame | None:
    """The version that was completed last; with ``missing_ok``, None where there is none yet."""
    try:
        markers = spark.read.parquet(f"{root}/current")
    except AnalysisException as error:
        if missing_ok and error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return spark.read.parquet(f"{root}/versions/{markers.agg(F.max_by('version', 'written_at')).first()[0]}")
