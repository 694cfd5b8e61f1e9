"""Exact copies by sorting content: equal texts end up side by side and are compared whole.

Rows are dealt to ranges of (opening, hash, part), with splitters that Spark samples, and sorted there
on disk if need be. Equal texts then are neighbours, which one window compares byte for byte. A text that
very many rows share is cut into parts, so that no task gets all of its rows; the few totals of such
parts are put together by SHA-256 afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Texts with more rows than this, or than one in PARTED of all rows, are cut into parts of this size.
PART_ROWS = 1000
#: At most this many texts can be cut into parts, so their list is safe to broadcast.
PARTED = 100_000
#: Letters of a text that splitters hold; they are sampled to the driver, so they must be short.
OPENING = 16
ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def lower_ascii(text: Column) -> Column:
    """Text with A-Z in lower case and everything else as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_largest: bool = False) -> DataFrame:
    """Every row without its text, with the row of its group of equal texts that stays.

    Texts are equal if they are identical but for the case of A-Z; null equals empty. Adds keep_id (the
    smallest id of the group, or its largest), group_size, kept (true for exactly one row of a group) and
    text_sha256, in place of input columns of these names. A null id stays only where a group has no other;
    of rows that share the id that stays, any one is kept. An empty table gives no rows.
    """
    names = [c for c in docs.columns if c != text_col and c not in ADDED]
    carried = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)]
    rows = docs.select(*carried, F.col(id_col).alias("id"), lower_ascii(F.col(text_col)).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    size = max(PART_ROWS, docs.count() // PARTED)
    large = rows.groupBy("hash").count().where(F.col("count") > size)
    large = large.select("hash", F.ceil(F.col("count") / size).alias("parts"))
    rows = rows.join(F.broadcast(large), "hash", "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("id"), "parts"), F.lit(-1)))
    ranges = rows.withColumn("opening", F.left("text", F.lit(OPENING))).repartitionByRange("opening", "hash", "part")

    # The ranges hold every (opening, hash, part) whole, so this window sorts them without another shuffle.
    same = Window.partitionBy("opening", "hash", "part", "text")
    first = F.col("id").desc_nulls_last() if keep_largest else F.col("id").asc_nulls_last()
    found = ranges.select(
        *[f"c{i}" for i in range(len(names))], "part", F.sha2("text", 256).alias("text_sha256"),
        F.first("id").over(same.orderBy(first)).alias("keep_id"),
        (F.row_number().over(same.orderBy(first)) == 1).alias("kept"),
        F.count("*").over(same).alias("group_size"),
    )
    winner = (F.max_by if keep_largest else F.min_by)(F.struct("keep_id", "part"), F.col("keep_id"))
    totals = (
        found.where("part >= 0 and kept").groupBy("text_sha256")
        .agg(F.coalesce(winner, F.first(F.struct("keep_id", "part"))).alias("winner"), F.sum("group_size").alias("total"))
    )
    whole = found.join(F.broadcast(totals.withColumnRenamed("text_sha256", "sha")), (F.col("part") >= 0) & (F.col("text_sha256") == F.col("sha")), "left")
    return whole.select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(names)],
        F.when(F.col("sha").isNull(), F.col("keep_id")).otherwise(F.col("winner.keep_id")).alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("kept") & (F.col("sha").isNull() | (F.col("part") == F.col("winner.part")))).alias("kept"),
        "text_sha256",
    )
