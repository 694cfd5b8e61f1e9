"""The three reports for every hour at once, and the documents per hour.

Records are first aggregated by the times that share their windows (``window_time``): counts per
country, names per state, counts per country and topic. Only these small partial results are then
sent to every hourly window that holds them and added up, keyed by ``window_end``. Streams store
the same partial results for each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.documents import statistics_json
from rsvpflow.functions.time import hour_of_day, hours_later, rsvp_time, to_utc, window_bounds, window_ends, window_time
from rsvpflow.operators.aggregates import sorted_name_set, top_topic_per_country
from rsvpflow.plans.reports import (
    COUNTRY_HOURS,
    STATE_HOURS,
    TOPIC_HOURS,
    country_entry,
    country_value,
    state_entry,
    state_value,
    topic_entry,
    topic_pairs,
    topic_value,
    us_state_rows,
)

WindowFn = Callable[[Column, int, bool], Column]


def timed(records: DataFrame) -> DataFrame:
    """Records with an RSVP time, with ``at``: the time that stands for them in all windows."""
    return records.withColumn("at", window_time(rsvp_time(F.col("mtime")))).where(F.col("at").isNotNull())


def country_partials(records: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Records per time and country; ``by`` names further columns to keep apart."""
    country = F.col("group.group_country").alias("group_country")
    return timed(records).groupBy("at", *by, country).agg(F.count(F.lit(1)).alias("count"))


def state_partials(records: DataFrame, states: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct names of US groups per time and state."""
    rows = us_state_rows(timed(records), states)
    return rows.select("at", *by, "state_name", F.col("group.group_name").alias("group_name")).distinct()


def topic_partials(records: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Topic entries per time, country and topic."""
    pairs = topic_pairs(timed(records), keep=("at", *by))
    return pairs.groupBy("at", *by, "group_country", "topic").agg(F.count(F.lit(1)).alias("count"))


def to_windows(partials: DataFrame, hours: int, include_end: bool, windows: WindowFn = window_ends) -> DataFrame:
    """Each partial result once per hourly window that holds it, with ``window_end``."""
    return partials.withColumn("window_end", F.explode(windows(F.col("at"), hours, include_end)))


def with_window_start(df: DataFrame, hours: int) -> DataFrame:
    return df.select(hours_later(F.col("window_end"), -hours).alias("window_start"), "*")


def country_counts_by_hour(partials: DataFrame, windows: WindowFn = window_ends) -> DataFrame:
    """query1 for every hour: window_start, window_end, group_country, count."""
    rows = to_windows(partials, COUNTRY_HOURS, True, windows)
    counts = rows.groupBy("window_end", "group_country").agg(F.sum("count").alias("count"))
    return with_window_start(counts, COUNTRY_HOURS)


def state_groups_by_hour(partials: DataFrame, windows: WindowFn = window_ends) -> DataFrame:
    """query2 for every hour: window_start, window_end, state_name, groups."""
    rows = to_windows(partials, STATE_HOURS, False, windows)
    sets = rows.groupBy("window_end", "state_name").agg(sorted_name_set(F.col("group_name")).alias("groups"))
    return with_window_start(sets, STATE_HOURS)


def top_topics_by_hour(partials: DataFrame, windows: WindowFn = window_ends) -> DataFrame:
    """query3 for every hour: window_start, window_end, group_country, topic, count."""
    rows = to_windows(partials, TOPIC_HOURS, False, windows)
    counts = rows.groupBy("window_end", "group_country", "topic").agg(F.sum("count").alias("count"))
    top = top_topic_per_country(counts, by=("window_end", "group_country"))
    return with_window_start(top, TOPIC_HOURS)


def documents_by_hour(
    country_counts: DataFrame,
    state_groups: DataFrame,
    top_topics: DataFrame,
    hours: DataFrame,
) -> DataFrame:
    """Three documents per hour in ``hours`` (column ``upper``): upper, report, time_start,
    time_end, statistics. A report with no rows at an hour gets ``[]``."""
    parts = []
    for name, rows, entry, value in (
        ("query1", country_counts, country_entry(), country_value),
        ("query2", state_groups, state_entry(), state_value),
        ("query3", top_topics, topic_entry(), topic_value),
    ):
        parts.append(
            rows.groupBy(F.col("window_end").alias("upper"))
            .agg(F.collect_list(entry).alias("_entries"))
            .select("upper", F.lit(name).alias("report"), statistics_json(F.col("_entries"), value).alias("statistics"))
        )
    docs = parts[0].unionByName(parts[1]).unionByName(parts[2])
    spans = F.create_map(
        F.lit("query1"), F.lit(COUNTRY_HOURS), F.lit("query2"), F.lit(STATE_HOURS), F.lit("query3"), F.lit(TOPIC_HOURS)
    )
    slots = hours.select("upper", F.explode(F.array(*[F.lit(n) for n in ("query1", "query2", "query3")])).alias("report"))
    joined = slots.join(docs, ["upper", "report"], "left")
    return joined.select(
        "upper",
        "report",
        hour_of_day(hours_later(F.col("upper"), -spans[F.col("report")])).alias("time_start"),
        hour_of_day(F.col("upper")).alias("time_end"),
        F.coalesce(F.col("statistics"), F.lit("[]")).alias("statistics"),
    )


def hours_with_rows(*tables: DataFrame) -> DataFrame:
    """Every ``window_end`` at which any of ``tables`` has a row, as ``upper``."""
    ends = [t.select(F.col("window_end").alias("upper")) for t in tables]
    out = ends[0]
    for more in ends[1:]:
        out = out.unionByName(more)
    return out.distinct()


def documents_at(records: DataFrame, states: DataFrame, times: Iterable[datetime | str]) -> DataFrame:
    """The three documents for each distinct time, as ``as_of``, each over all ``records``.

    Times in the same hour share one computation and get equal documents. No times give no rows.
    """
    times = sorted({to_utc(t) for t in times})
    asked = records.sparkSession.createDataFrame([(t, window_bounds(t, 0).upper) for t in times], "as_of timestamp, upper timestamp")
    bounds = [window_bounds(t, max(COUNTRY_HOURS, STATE_HOURS, TOPIC_HOURS)) for t in times]
    if bounds:
        # The closed window ends with the whole second at its upper edge.
        records = records.where(F.col("mtime").between(bounds[0].lower_ms, bounds[-1].upper_ms + 999))
    uppers = sorted({b.upper for b in bounds})

    def windows(t: Column, hours: int, include_end: bool) -> Column:
        return F.filter(window_ends(t, hours, include_end), lambda end: end.isin(uppers) if uppers else F.lit(False))

    docs = documents_by_hour(
        country_counts_by_hour(country_partials(records), windows),
        state_groups_by_hour(state_partials(records, states), windows),
        top_topics_by_hour(topic_partials(records), windows),
        asked.select("upper").distinct(),
    )
    return asked.join(docs, "upper").select("as_of", "report", "time_start", "time_end", "statistics")
