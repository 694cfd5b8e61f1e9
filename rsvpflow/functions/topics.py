"""Topic-list expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOPIC_SEPARATOR = ";"


def topic_names(group_topics: Column) -> Column:
    """``topic_name`` of each entry, in order, repeats and nulls kept; null list gives null."""
    return group_topics.getField("topic_name")


def join_topics(group_topics: Column) -> Column:
    """Topic names joined by ';' in list order, skipping null names; ``[]`` gives ''."""
    return F.array_join(topic_names(group_topics), TOPIC_SEPARATOR)


def split_topics(topics: Column) -> Column:
    """Stored topic text back to a list: split on every ';' ('' gives [''], null stays null)."""
    return F.split(topics, TOPIC_SEPARATOR, -1)
