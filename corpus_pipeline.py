"""From raw documents to a training order, in five stages over the whole corpus.

Each stage takes the session, the documents its predecessor kept and the folder of tables, and
returns the documents it keeps. `run` stores every stage's result as Parquet in the session's shared
folder and reads it again for the next, so that a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.llm.contamination import find_contained
from rsvpflow.llm.jobs import held_out, table
from rsvpflow.llm.mixing import mix_sources
from rsvpflow.llm.near_duplicates import near_duplicates
from rsvpflow.llm.quality import score_quality
from rsvpflow.llm.repeated_passages import remove_repeated_passages
from rsvpflow.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the raw documents' labels."""
    labels = table(spark, folder, "labels").where(~held_out(0)).select("doc_id", "quality")
    return score_quality(docs, labels).where("predicted = 1").select(docs.columns)


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a row_number each, stored so that the numbers stay. Ids may be null or repeated."""
    path = new_run_dir(spark, "numbered")
    docs.withColumn("row_number", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, a null id coming last."""
    rows = numbered(spark, docs)
    groups = near_duplicates(rows, "row_number").select("row_number", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_number")
    first = groups.join(rows.select("row_number", "doc_id"), "row_number").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row_number"), "row_number", "left_semi").select(docs.columns)


def remove_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages of 35 words or more that recur; no document is dropped."""
    return remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop exactly the rows that hold an item of the benchmark, whatever their ids."""
    rows = numbered(spark, docs)
    leaks = find_contained(rows, table(spark, folder, "benchmark"), "row_number").select("row_number").distinct()
    return rows.join(leaks, "row_number", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat small sources up to twice and place every document in the training order."""
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", remove_passages),
    ("benchmark_leaks", drop_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, results = table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(results, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
