"""Decode and parse log records into RSVP columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

from rsvpflow.functions.json_text import (
    STRICT_JSON_OPTIONS,
    decode_utf8,
    is_json_object_text,
)
from rsvpflow.schema import RSVP_SCHEMA, prune

IS_RECORD = "is_record"

# With this setting, the last of several equal keys in a topic entry counts, as in the rest of a record.
# Without it, one such entry would make the whole list null.
REPEATED_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def untyped(kind: DataType) -> DataType:
    """The type to parse with so that text fields keep what they were in JSON: the parser would turn
    a number, a boolean or an object into text."""
    if isinstance(kind, StringType):
        return VariantType()
    if isinstance(kind, ArrayType):
        return ArrayType(VariantType())
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, untyped(f.dataType)) for f in kind.fields])
    return kind


def typed(value: Column, kind: DataType) -> Column:
    """A value parsed as ``untyped(kind)`` as the type itself; what is of another type is null."""
    if isinstance(kind, StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(kind, ArrayType):
        fields = kind.elementType.fields

        def entry(e: Column) -> Column:
            parts = [typed(F.try_variant_get(e, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in fields]
            return F.when(F.schema_of_variant(e).startswith("OBJECT"), F.struct(*parts))

        return F.transform(value, entry)
    if isinstance(kind, StructType):
        return F.when(value.isNotNull(), F.struct(*[typed(value.getField(f.name), f.dataType).alias(f.name) for f in kind.fields]))
    return value


def decode_log(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The log's bytes as text: partition, offset, log_time and value (UTF-8, U+FFFD for bad
    bytes, null kept), then the columns in ``keep``. The record key is dropped; nothing is filtered or
    deduplicated."""
    return log.select(
        "partition",
        "offset",
        F.col("timestamp").alias("log_time"),
        decode_utf8(F.col("value")).alias("value"),
        *keep,
    )


def parse_rsvps(
    log: DataFrame,
    fields: Sequence[str] | None = None,
    keep: Sequence[str | Column] = ("partition", "offset"),
    text_column: str | None = None,
) -> DataFrame:
    """One row per log row: ``keep``, ``is_record`` and the RSVP's top-level fields.

    A row is a record when its value, decoded as UTF-8, is exactly one JSON object. Fields of
    other rows are null. Absent or wrongly typed fields are null, each on its own. ``fields``
    lists the dotted paths a caller needs (``group.group_country``); the parser then skips the
    rest of each record, which matters when the log is large. ``text_column`` names a column
    that already holds the decoded text instead of the binary ``value``.
    """
    log.sparkSession.conf.set(REPEATED_KEYS_CONF, "true")
    text = F.col(text_column) if text_column else decode_utf8(F.col("value"))
    schema = prune(RSVP_SCHEMA, fields)
    staged = log.select(*keep, text.alias("_text"))
    staged = staged.select(*staged.columns, is_json_object_text(F.col("_text")).alias(IS_RECORD))
    kept = [c for c in staged.columns if c not in ("_text", IS_RECORD)]
    parsed = staged.select(
        *kept,
        IS_RECORD,
        F.explode(F.array(F.when(F.col(IS_RECORD), F.from_json("_text", untyped(schema), STRICT_JSON_OPTIONS)))).alias("_rsvp"),
    )
    return parsed.select(*kept, IS_RECORD, *[typed(F.col("_rsvp").getField(f.name), f.dataType).alias(f.name) for f in schema.fields])


def records(
    log: DataFrame,
    fields: Sequence[str] | None = None,
    keep: Sequence[str | Column] = ("partition", "offset"),
    text_column: str | None = None,
) -> DataFrame:
    """Only the log rows that are RSVP records, parsed as in ``parse_rsvps``.

    The validity check is a filter of its own and the parse runs unguarded after it, so each of
    the two passes over a record's text happens once (a guarded parse would repeat the check
    once the filter is pushed below it).
    """
    log.sparkSession.conf.set(REPEATED_KEYS_CONF, "true")
    text = F.col(text_column) if text_column else decode_utf8(F.col("value"))
    schema = prune(RSVP_SCHEMA, fields)
    staged = log.select(*keep, text.alias("_text")).where(is_json_object_text(F.col("_text")))
    kept = [c for c in staged.columns if c != "_text"]
    # Exploding a list of one keeps later filters from repeating the parse.
    parsed = staged.select(*kept, F.explode(F.array(F.from_json("_text", untyped(schema), STRICT_JSON_OPTIONS))).alias("_rsvp"))
    return parsed.select(*kept, *[typed(F.col("_rsvp").getField(f.name), f.dataType).alias(f.name) for f in schema.fields])
