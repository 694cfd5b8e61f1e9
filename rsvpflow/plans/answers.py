"""Many keyed lookups answered at once from stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.operators import lookups
from rsvpflow.operators.parse import records

#: The key that a feed line asks for on each route.
ROUTE_KEYS = {
    "cities": "group.group_country",
    "events": "event.event_id",
    "groups": "group.group_city",
    "events_by_group": "group.group_id",
}
ANSWER_COLUMNS = (
    "country", "city", "city_name", "group_id", "group_name", "event_id", "event_name", "event_time", "topics", "topic_list",
)


def requests_of(lines: DataFrame) -> DataFrame:
    """The distinct requests (``route``, ``key``) of captured feed lines: one for each key that a JSON
    object among them holds. Other lines ask for nothing."""
    parsed = records(lines, tuple(ROUTE_KEYS.values()), keep=(), text_column="line")
    asked = F.array(*[
        F.struct(F.lit(route).alias("route"), F.col(field).cast("string").alias("key")) for route, field in ROUTE_KEYS.items()
    ])
    return parsed.select(F.explode(asked).alias("asked")).select("asked.*").where(F.col("key").isNotNull()).distinct()


def answer_requests(
    requests: DataFrame, event_cities: DataFrame, event_details: DataFrame, cities_groups: DataFrame, groups_events: DataFrame
) -> DataFrame:
    """Every row that the lookup of a request's route gives for its key, with its place ``pos``.

    A request that finds nothing gives one row with ``pos`` 0. Columns that a lookup lacks are null.
    ``requests`` is read several times, so it should be stored.
    """

    def keys(route: str):
        return requests.where(F.col("route") == route).select("key")

    events = lookups.events(event_details, keys("events")).withColumnRenamed("topics", "topic_list").withColumn("pos", F.lit(1))
    group_ids = keys("events_by_group").select(F.col("key").try_cast("long"))
    found = {
        "cities": (lookups.cities(event_cities, keys("cities")), "country"),
        "events": (events, "event_id"),
        "groups": (lookups.groups(cities_groups, keys("groups")), "city_name"),
        "events_by_group": (lookups.group_events(groups_events, group_ids), "group_id"),
    }
    answers = None
    for route, (rows, key) in found.items():
        rows = rows.withColumns({"route": F.lit(route), "key": F.col(key).cast("string")})
        answers = rows if answers is None else answers.unionByName(rows, allowMissingColumns=True)
    joined = requests.join(answers, ["route", "key"], "left")
    return joined.select("route", "key", F.coalesce("pos", F.lit(0)).alias("pos"), *ANSWER_COLUMNS)
