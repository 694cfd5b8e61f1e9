"""Ranks within keys that may hold most of a table's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.session import shared_dir

#: Bits of Spark's row ids that count the rows of one partition.
ROW_BITS = 33


def rank_within(rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Adds ``name``: the rank 1, 2, ... of each row among those of its keys, in ascending order.

    Rows are sorted into ranges of (keys, order), so a key with very many rows is spread over many
    tasks. Each range counts its rows per key, and a row's rank is its place in its range plus the counts
    of the ranges before. The sorted rows are checkpointed, as their places must not change in between.
    """
    shared_dir(rows.sparkSession)
    columns = rows.columns
    ordered = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    placed = ordered.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_range", F.shiftright("_place", ROW_BITS))
    ranges = placed.groupBy(*keys, "_range").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range")) - F.col("_rows")
    ranges = ranges.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_of"), (before - F.col("_first") + 1).alias("_shift"))
    same = F.col("_range") == F.col("_of")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
    return placed.join(ranges, same).select(*columns, (F.col("_place") + F.col("_shift")).alias(name))
