"""An archive of every RSVP, kept apart from the log, which holds only a few hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.operators.parse import records
from rsvpflow.schema import RSVP_SCHEMA

DIGEST = "value_sha256"


def distinct_rsvps(log: DataFrame) -> DataFrame:
    """One typed row per distinct record value: the first append, with every RSVP field by its own
    name and the value's digest. Rows that are not RSVP objects are left out."""
    first = F.min(F.struct("timestamp", "partition", "offset", "value")).alias("_first")
    appended = log.where(F.col("value").isNotNull()).groupBy(F.unhex(F.sha2("value", 256)).alias(DIGEST)).agg(first)
    rows = appended.select("_first.*", DIGEST)
    parsed = records(rows, keep=("partition", "offset", F.col("timestamp").alias("log_time"), DIGEST))
    fields = [f"{f.name}.*" if hasattr(f.dataType, "fields") else f.name for f in RSVP_SCHEMA.fields]
    return parsed.select("partition", "offset", "log_time", *fields, DIGEST)


def archive_rsvps(log: DataFrame, path: str) -> DataFrame:
    """Add the log's RSVPs that the archive at ``path`` lacks and return the whole archive.

    A value is archived once, however often it is delivered. What the log has dropped since stays.
    """
    found = distinct_rsvps(log)
    found.limit(0).write.mode("ignore").parquet(path)  # an archive to compare with on the first run
    archived = log.sparkSession.read.schema(found.schema).parquet(path)
    found.join(archived.select(DIGEST), DIGEST, "left_anti").select(found.columns).write.mode("append").parquet(path)
    return log.sparkSession.read.schema(found.schema).parquet(path).drop(DIGEST)
