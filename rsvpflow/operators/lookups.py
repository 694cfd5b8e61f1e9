"""Keyed lookups over the keyed tables.

Each lookup takes keys, as a list or as the first column of a DataFrame, and answers one key or many
in one call. A list becomes a filter on the table's key, which reaches the scan of a stored table and
the rows below an aggregation that is still to be computed. A DataFrame of keys becomes a left-semi
join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.topics import split_topics
from rsvpflow.operators.ranks import rank_within


def _matching(table: DataFrame, column: str, keys: Iterable | DataFrame) -> DataFrame:
    if isinstance(keys, DataFrame):
        return table.join(keys.select(F.col(keys.columns[0]).alias(column)), column, "left_semi")
    return table.where(F.col(column).isin(list(keys)))


def _ranked(hits: DataFrame, key: str, order: str) -> DataFrame:
    return rank_within(hits, [key], [order], "pos").withColumn("pos", F.col("pos").cast("int"))


def countries(event_cities: DataFrame) -> DataFrame:
    """Every country seen with a city, once each, in no set order."""
    return event_cities.select("country").distinct()


def cities(event_cities: DataFrame, country_codes: Iterable[str] | DataFrame) -> DataFrame:
    """Cities of the given countries, ``pos`` = rank by city in code-point order."""
    hits = _matching(event_cities, "country", country_codes)
    return _ranked(hits, "country", "city").select("country", "city", "pos")


def events(event_details: DataFrame, event_ids: Iterable[str] | DataFrame) -> DataFrame:
    """Details of the given events, with the stored topic text split back into a list."""
    hits = _matching(event_details, "event_id", event_ids)
    return hits.select(
        "event_id",
        "event_name",
        "event_time",
        split_topics(F.col("topics")).alias("topics"),
        "group_name",
        "country",
        "city",
    )


def groups(cities_groups: DataFrame, city_names: Iterable[str] | DataFrame) -> DataFrame:
    """Groups listed under the given cities, ``pos`` = rank by group id."""
    hits = _matching(cities_groups, "city_name", city_names)
    return _ranked(hits, "city_name", "group_id").select("city_name", "group_name", "group_id", "pos")


def group_events(groups_events: DataFrame, group_ids: Iterable[int] | DataFrame) -> DataFrame:
    """Events of the given groups, topics left as stored text, ``pos`` = rank by event id as
    text. The event id itself is not returned."""
    hits = _matching(groups_events, "group_id", group_ids)
    return _ranked(hits, "group_id", "event_id").select(
        "group_id",
        "pos",
        "event_name",
        "event_time",
        "topics",
        "group_name",
        "country",
        "city",
    )
