"""The states join, and a broadcast that is only used behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension of up to this many rows is shipped to every task instead of shuffling the facts.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned unmarked, so the
    planner falls back to a shuffle join (or adaptive execution converts it at run time).
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_state_name(
    records: DataFrame,
    states: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join of ``group.group_state`` to the states' ``code``, exact and case-sensitive.

    Null and unknown codes drop out; a states line listed twice doubles its records. Adds
    ``group_state`` and ``state_name``.
    """
    dim = broadcast_if_small(
        states.select(F.col("code").alias("_code"), "state_name"), max_broadcast_rows
    )
    joined = records.join(dim, F.col("group.group_state") == F.col("_code"), "inner")
    return joined.withColumn("group_state", F.col("group.group_state")).drop("_code")
