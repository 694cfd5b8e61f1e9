"""Aggregations behind the reports: counts, group-name sets and the top topic per country.

All of them aggregate partially before the shuffle, so a country or state holding a large share
of the records costs one row per task on the wire, not one row per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_country(records: DataFrame) -> DataFrame:
    """RSVP records per ``group.group_country``; a null country is its own row."""
    return records.groupBy(F.col("group.group_country").alias("group_country")).agg(
        F.count(F.lit(1)).alias("count")
    )


def sorted_name_set(names: Column) -> Column:
    """Distinct non-null names, ascending by code point (``[]`` when all are null)."""
    return F.array_sort(F.collect_set(names))


def groups_by_state(joined: DataFrame) -> DataFrame:
    """Distinct group names per state name, sorted; same-named groups appear once."""
    return joined.groupBy("state_name").agg(sorted_name_set(F.col("group.group_name")).alias("groups"))


def explode_topics(records: DataFrame, keep: Sequence[str] = (), with_pos: bool = False) -> DataFrame:
    """One row per ``group.group_topics`` entry: ``topic`` is its ``topic_name``.

    Repeats stay, a null name gives a null topic, an empty or null list gives no row. ``keep``
    names columns to carry along; ``with_pos`` adds the 0-based position in the list.
    """
    topics = F.col("group.group_topics")
    if with_pos:
        exploded = records.select(*keep, F.posexplode(topics).alias("pos", "_entry"))
        return exploded.select(*keep, "pos", F.col("_entry.topic_name").alias("topic"))
    exploded = records.select(*keep, F.explode(topics).alias("_entry"))
    return exploded.select(*keep, F.col("_entry.topic_name").alias("topic"))


def count_by_topic(pairs: DataFrame) -> DataFrame:
    """(country, topic) pairs counted; null country and null topic are groups of their own."""
    return pairs.groupBy("group_country", "topic").agg(F.count(F.lit(1)).alias("count"))


def top_topic_order() -> list[Column]:
    """Highest count first; ties to the smallest topic by code point, a null topic last."""
    return [F.col("count").desc(), F.col("topic").asc_nulls_last()]


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per ``by`` group: the first by ``order``.

    ``row_number`` with a rank-1 filter lets Spark cut each group to one row inside every task
    before the shuffle, so a large group never travels whole.
    """
    window = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def top_topic_per_country(counts: DataFrame, by: Sequence[str] = ("group_country",)) -> DataFrame:
    """The most frequent topic per country from ``count_by_topic`` output."""
    return top_per_group(counts, list(by), top_topic_order()).select(*by, "topic", "count")


def top_topic_per_country_agg(counts: DataFrame, by: Sequence[str] = ("group_country",)) -> DataFrame:
    """Same as ``top_topic_per_country`` as a plain aggregation (usable where window functions
    are not, such as inside a streaming query): the minimum of (-count, topic is null, topic)."""
    best = F.min(
        F.struct(
            (-F.col("count")).alias("neg_count"),
            F.col("topic").isNull().alias("null_topic"),
            F.col("topic").alias("topic"),
            F.col("count").alias("count"),
        )
    )
    return counts.groupBy(*by).agg(best.alias("_best")).select(*by, "_best.topic", "_best.count")
