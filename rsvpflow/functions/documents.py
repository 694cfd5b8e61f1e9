"""Report documents: ``{"time_start": h, "time_end": h, "statistics": [{key: value}, ...]}``.

``statistics`` holds one single-key object per report row, sorted by key in code-point order. A
null key is written as the text ``"null"`` (a JSON object key cannot be null).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_KEY = "null"


def entry_key(key: Column) -> Column:
    return F.coalesce(key.cast("string"), F.lit(NULL_KEY))


def statistics_json(entries: Column, value: Callable[[Column], Column]) -> Column:
    """``entries`` is an array of structs whose first field ``k`` is the key; ``value`` builds
    the entry's JSON value from the struct. Returns the sorted statistics array as JSON text."""
    ordered = F.array_sort(entries)
    return F.to_json(F.transform(ordered, lambda e: F.create_map(e.getField("k"), value(e))))


def document_json(time_start: Column, time_end: Column, statistics: Column) -> Column:
    """The whole document as one JSON text (``statistics`` already JSON text, of any size)."""
    times = F.to_json(F.struct(time_start.alias("time_start"), time_end.alias("time_end")))
    return F.concat(F.regexp_replace(times, r"\}$", ',"statistics":'), statistics, F.lit("}"))
