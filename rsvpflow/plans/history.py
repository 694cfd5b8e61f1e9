"""Stored report documents: serving the current one, and turning all of them into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.json_text import is_json_object_text


def current_documents(report_files: DataFrame) -> DataFrame:
    """Per report name, the row with the latest ``written_at``, body byte for byte."""
    latest = report_files.groupBy("name").agg(F.max(F.struct("written_at", "body")).alias("_l"))
    return latest.select("name", "_l.written_at", "_l.body")


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _one_entry(obj: Column) -> tuple[Column, Column]:
    """(key, value) of a one-key JSON object held in a variant; nulls for any other shape."""
    as_map = F.try_variant_get(obj, "$", "map<string,variant>")
    single = F.size(as_map) == 1
    return (
        F.when(single, F.map_keys(as_map)[0]),
        F.when(single, F.map_values(as_map)[0]),
    )


def _bigint(v: Column) -> Column:
    return F.when(_json_type(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def report_history(report_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every stored document as tidy rows, and the bodies set aside.

    A body must be one JSON object with integer ``time_start`` and ``time_end`` and an array
    ``statistics``; other bodies go to the second DataFrame. Each statistics entry gives one
    row: ``entry`` is its single key ("null" included), and by report name ``count``
    (query1.json), ``groups`` (query2.json, the stored list in order) or ``topic`` and
    ``count`` (query3.json) are filled. An entry of another shape keeps its row with nulls.
    """
    doc = F.when(is_json_object_text(F.col("body")), F.try_parse_json(F.col("body")))
    parsed = report_files.select(
        "name",
        "written_at",
        "body",
        F.when(_json_type(F.try_variant_get(doc, "$.time_start", "variant")) == "BIGINT",
               F.try_variant_get(doc, "$.time_start", "int")).alias("time_start"),
        F.when(_json_type(F.try_variant_get(doc, "$.time_end", "variant")) == "BIGINT",
               F.try_variant_get(doc, "$.time_end", "int")).alias("time_end"),
        F.try_variant_get(doc, "$.statistics", "array<variant>").alias("_stats"),
    )
    ok = F.col("time_start").isNotNull() & F.col("time_end").isNotNull() & F.col("_stats").isNotNull()
    rejected = parsed.where(~ok).select("name", "written_at", "body")
    entries = parsed.where(ok).select(
        "name", "written_at", "time_start", "time_end", F.posexplode("_stats").alias("_pos", "_entry")
    )
    key, value = _one_entry(F.col("_entry"))
    entries = entries.select("name", "written_at", "time_start", "time_end", key.alias("entry"), value.alias("_value"))
    inner_key, inner_value = _one_entry(F.col("_value"))
    is_q1 = F.col("name") == "query1.json"
    is_q2 = F.col("name") == "query2.json"
    is_q3 = F.col("name") == "query3.json"
    rows = entries.select(
        "name",
        "written_at",
        "time_start",
        "time_end",
        "entry",
        F.when(is_q3, inner_key).alias("topic"),
        F.when(is_q1, _bigint(F.col("_value"))).when(is_q3, _bigint(inner_value)).alias("count"),
        F.when(is_q2 & _json_type(F.col("_value")).isin("ARRAY<STRING>", "ARRAY<VOID>"),
               F.try_variant_get(F.col("_value"), "$", "array<string>")).alias("groups"),
    )
    return rows, rejected
