"""Search for events by words, over a stored index of words."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rsvpflow.sinks.generations import read_current, replace_table

#: How soon repeats of a word stop counting, and how much a long text weighs against it.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
BUCKETS = 64


@F.pandas_udf(StringType())
def plain(text: pd.Series) -> pd.Series:
    """Text in compatibility form (NFKC) and lower case."""
    return text.map(lambda t: unicodedata.normalize("NFKC", t).lower(), na_action="ignore")


def words(text: Column) -> Column:
    """The longest runs of letters, marks and numbers, repeats included."""
    return F.regexp_extract_all(plain(text), F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1))


def bucket_of(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def store_index(event_details: DataFrame, root: str) -> None:
    """Store, for each word, the events that have it, how often, and how common it is, in buckets of words.

    An event's words are those of its name, topics and group together.
    """
    text = F.concat_ws(" ", "event_name", "topics", "group_name")
    held = event_details.select("event_id", "event_name", words(text).alias("words")).withColumn("length", F.size("words"))
    entries = held.select("event_id", "event_name", "length", F.explode("words").alias("word"))
    entries = entries.groupBy("word", "event_id", "event_name", "length").agg(F.count("*").alias("times"))
    common = entries.groupBy("word").agg(F.count("*").alias("events"))
    replace_table(held.agg(F.count("*").alias("all_events"), F.avg("length").alias("mean_length")), f"{root}/sizes")
    indexed = entries.join(common, "word").withColumn("bucket", bucket_of(F.col("word")))
    replace_table(indexed.hint("rebalance", "bucket"), f"{root}/words", partition_by="bucket")


def search(spark: SparkSession, root: str, queries: Iterable[str], top: int = 10) -> DataFrame:
    """The ``top`` events for each distinct query, best first, by the BM25 score of the query's distinct words.

    Events without any of the words never appear; ties go to the smallest event id. Only the buckets of
    the queries' words are read.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(words(F.col("query")))).alias("word"))
    buckets = [r[0] for r in asked.select(bucket_of(F.col("word"))).distinct().collect()]
    found = read_current(spark, f"{root}/words").where(F.col("bucket").isin(buckets)).join(F.broadcast(asked), "word")
    found = found.crossJoin(F.broadcast(read_current(spark, f"{root}/sizes")))
    rarity = F.log1p((F.col("all_events") - F.col("events") + 0.5) / (F.col("events") + 0.5))
    share = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length"))
    score = F.round(F.sum(rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + share)), 6)
    scored = found.groupBy("query", "event_id", "event_name").agg(score.alias("score"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "event_id"))
    return scored.withColumn("pos", place).where(F.col("pos") <= top).select("query", "pos", "event_id", "event_name", "score")
