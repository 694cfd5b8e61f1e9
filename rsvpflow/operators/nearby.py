"""The nearest other events of every event, by great-circle distance."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.functions.time import to_utc
from rsvpflow.session import shared_dir

PLACE_FIELDS = ("mtime", "rsvp_id", "event.event_id", "venue.lon", "venue.lat", "group.group_lon", "group.group_lat")
EARTH_KM = 6371.0


def event_places(rsvps: DataFrame) -> DataFrame:
    """event_id, lon and lat: the venue's from the latest record that has a valid one, else the group's.

    The highest (mtime, rsvp_id, lon, lat) is the latest, null lowest. Events without either are left out.
    """

    def latest(lon: str, lat: str) -> Column:
        valid = F.col(lon).between(-180, 180) & F.col(lat).between(-90, 90)
        return F.max(F.when(valid, F.struct("mtime", "rsvp_id", F.col(lon).alias("lon"), F.col(lat).alias("lat"))))

    place = F.coalesce(latest("venue.lon", "venue.lat"), latest("group.group_lon", "group.group_lat")).alias("_place")
    found = rsvps.where("event.event_id is not null").groupBy("event.event_id").agg(place)
    return found.where("_place is not null").select("event_id", "_place.lon", "_place.lat")


def distance_km(lon: Column, lat: Column, other_lon: Column, other_lat: Column) -> Column:
    """Great-circle distance on a sphere, to the metre."""
    rise, turn = F.sin(F.radians(other_lat - lat) / 2), F.sin(F.radians(other_lon - lon) / 2)
    part = rise * rise + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * turn * turn
    return F.round(2 * EARTH_KM * F.asin(F.least(F.sqrt(part), F.lit(1.0))), 3)


def _cell(side: float, reach: int) -> Column:
    """The cubes around a place, of those that space is cut into: its own and all within `reach` of it."""
    lon, lat = F.radians("lon"), F.radians("lat")
    x, y, z = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    steps = range(-reach, reach + 1)
    at = [F.floor(c * EARTH_KM / side) for c in (x, y, z)]
    return F.array(*[F.struct((at[0] + i).alias("x"), (at[1] + j).alias("y"), (at[2] + k).alias("z")) for i in steps for j in steps for k in steps])


def nearby_events(places: DataFrame, event_details: DataFrame, as_of: datetime | str, radius_km: float = 50, count: int = 10) -> DataFrame:
    """The `count` nearest other events of every event after ``as_of``: event_id, pos, near_id and km.

    Only events up to the radius away count; equal distances go by near_id. Events at one place share one
    search, in which every place offers only its first ids. The search starts close by and widens only for
    places that have found too few, so crowded towns aren't compared as a whole.
    """
    upcoming = event_details.where(F.col("event_time") > F.lit(to_utc(as_of))).select("event_id")
    shared_dir(places.sparkSession)
    # Adding zero turns -0.0 into 0.0, so that equal places have equal keys.
    events = places.join(upcoming, "event_id").select("event_id", (F.col("lon") + 0.0).alias("lon"), (F.col("lat") + 0.0).alias("lat")).checkpoint()
    first = Window.partitionBy("lon", "lat").orderBy("event_id")
    offered = (
        events.withColumn("n", F.row_number().over(first)).where(F.col("n") <= count + 1)
        .groupBy("lon", "lat").agg(F.collect_list("event_id").alias("ids")).checkpoint()
    )
    nearest = Window.partitionBy("lon", "lat").orderBy("km", "near_id")
    left, done = offered.select("lon", "lat"), []
    for reach in (radius_km / 16, radius_km / 4, radius_km):
        side = reach + 0.001  # distances are rounded
        others = offered.select(F.col("lon").alias("near_lon"), F.col("lat").alias("near_lat"), "ids", _cell(side, 0)[0].alias("cell"))
        km = distance_km(F.col("lon"), F.col("lat"), F.col("near_lon"), F.col("near_lat"))
        found = (
            left.withColumn("cell", F.explode(_cell(side, 1))).join(others, "cell").withColumn("km", km).where(F.col("km") <= reach)
            .select("lon", "lat", "km", F.explode("ids").alias("near_id"))
            .withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= count + 1)
            .groupBy("lon", "lat").agg(F.array_sort(F.collect_list(F.struct("km", "near_id"))).alias("near")).checkpoint()
        )
        enough = F.size("near") > count
        done.append(found if reach == radius_km else found.where(enough))
        left = found.where(~enough).select("lon", "lat")
    near = F.slice(F.filter("near", lambda e: e.near_id != F.col("event_id")), 1, count)
    ranked = events.join(reduce(DataFrame.unionByName, done), ["lon", "lat"]).select("event_id", F.posexplode(near).alias("pos", "e"))
    return ranked.select("event_id", (F.col("pos") + 1).alias("pos"), "e.near_id", "e.km")
