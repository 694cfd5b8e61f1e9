"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.llm.stored import stored
from rsvpflow.session import shared_dir


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so once its driver's JVM has collected the steps' plans as garbage. Many short steps with
    a checkpoint each fill the disk long before they fill the driver's memory, so this asks for it.
    """
    spark.sparkContext._jvm.System.gc()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that an edge (a, b) names; component is its smallest node.

    Alternates two steps that keep the graph's components and its number of edges: each node's
    larger neighbours are hung on its smallest neighbour, then its smaller ones are. The edges end
    up as stars round each component's smallest node, after about log(n) turns. Edges with a null
    end and loops link nothing. Every turn is stored, so a lost executor costs one turn.
    """
    shared_dir(edges.sparkSession)
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a != b").distinct())
        before, state = state, _state(edges)
        del both, lowest, large, small
        free_shuffles(edges.sparkSession)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def joined_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """The components after more edges (a, b) are added; only the components that these name are searched."""
    for side in "ab":
        names = components.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))
        edges = edges.join(names, side, "left")
    merged = connected_components(edges.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")))
    renamed = components.join(merged.select(F.col("node").alias("component"), F.col("component").alias("now")), "component", "left")
    new = merged.join(components.select("node"), "node", "left_anti")
    return renamed.select("node", F.coalesce("now", "component").alias("component")).unionByName(new.select("node", "component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
