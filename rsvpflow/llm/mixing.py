"""Mix sources to target weights by temperature, and realise the weights as block permutations.

Each source's share of all words is raised to one exponent between 0 and 1 and normalised: 1 keeps
the shares, 0 makes all sources equal. The exponent is found by bisection. A source then gets a
budget of words. It is dealt out as whole permutations of the source's documents and a last one
that is cut where the budget ends.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.session import shared_dir

#: Parts that a source's documents are hashed to; only the part that holds a budget's end is sorted.
SLOTS = 4096
BROADCAST_SOURCES = 100_000
PLAN = "source string, passes double, whole int, cut_slot long, cut_order long"


def tempered(shares: dict, exponent: float) -> dict:
    powers = {k: s**exponent for k, s in shares.items() if s > 0}
    total = sum(powers.values())
    return {k: p / total for k, p in powers.items()}


def entropy(weights: dict) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def repeats(shares: dict, weights: dict) -> dict:
    """Passes over each source if the source least favoured is used exactly once."""
    least = min(weights[k] / shares[k] for k in weights)
    return {k: weights[k] / shares[k] / least for k in weights}


def find_exponent(shares: dict, max_repeats: float | None = None, target_entropy: float | None = None) -> float:
    """The smallest exponent that keeps every source within max_repeats passes and entropy at most the target."""

    def fits(exponent: float) -> bool:
        weights = tempered(shares, exponent)
        return (max_repeats is None or max(repeats(shares, weights).values(), default=1) <= max_repeats) and (
            target_entropy is None or entropy(weights) <= target_entropy
        )

    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def mix_sources(docs: DataFrame, source_col: str = "source", text_col: str = "text", max_repeats: float | None = 2.0, target_entropy: float | None = None) -> DataFrame:
    """Every document as often as its source's weight asks for, at least once.

    Returns the input's columns, one row for each use, with pass (from 0) and position (0 to 1) added
    in place of columns of these names. In order of position, sources are mixed to their weights
    throughout. A source's last pass ends at the document that completes its budget of words. A null
    source is a source of its own; texts without words count one word.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop("pass", "position")
    names, columns = docs.columns, [f"c{i}" for i in range(len(docs.columns))]
    source, text = (columns[names.index(c)] for c in (source_col, text_col))
    docs = docs.toDF(*columns)
    docs = docs.withColumns({
        "source": F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")),
        "order": F.xxhash64(*[c for c, kind in docs.dtypes if "map<" not in kind]),
    }).withColumn("slot", F.pmod("order", F.lit(SLOTS)))
    sized = docs.select("source", "slot", "order", F.greatest(F.lit(1), F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))).cast("long").alias("words"))
    budgets = _budgets(sized, max_repeats, target_entropy)
    if len(budgets) <= BROADCAST_SOURCES:
        plan = F.broadcast(docs.sparkSession.createDataFrame(budgets, PLAN))
    else:
        plan = docs.sparkSession.createDataFrame(budgets, PLAN)
    last = (F.col("slot") < F.col("cut_slot")) | ((F.col("slot") == F.col("cut_slot")) & (F.col("order") <= F.col("cut_order")))
    uses = F.col("whole") + F.when(last, 1).otherwise(0)
    place = F.pmod(F.xxhash64("order", "pass"), F.lit(1 << 53)) / float(1 << 53)
    return (
        docs.join(plan, "source").withColumn("pass", F.explode(F.sequence(F.lit(0), uses - 1)))
        .select(*columns, "pass", ((F.col("pass") + place * F.least(F.lit(1.0), F.col("passes") - F.col("pass"))) / F.col("passes")).alias("position"))
        .toDF(*names, "pass", "position")
    )


def _budgets(sized: DataFrame, max_repeats: float | None, target_entropy: float | None) -> list[tuple]:
    """For each source: passes, whole passes, and the slot and order at which the last pass ends."""
    slots = sized.groupBy("source", "slot").agg(F.sum("words").alias("words")).checkpoint()
    sizes = {r.source: r.words for r in slots.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    total = sum(sizes.values())
    shares = {k: n / total for k, n in sizes.items()}
    passes = repeats(shares, tempered(shares, find_exponent(shares, max_repeats, target_entropy))) if sizes else {}
    # Passes are whole but for rounding where nothing is cut.
    passes = {k: round(n, 9) for k, n in passes.items()}
    rest = [(k, (n - math.floor(n)) * sizes[k]) for k, n in passes.items() if n > math.floor(n)]
    spark = sized.sparkSession
    earlier = F.sum("words").over(Window.partitionBy("source").orderBy("slot")) - F.col("words")
    ends = (
        slots.join(spark.createDataFrame(rest, "source string, budget double"), "source")
        .withColumn("earlier", earlier).where("earlier < budget")
        .groupBy("source").agg(F.max(F.struct("slot", (F.col("budget") - F.col("earlier")).alias("left"))).alias("end")).select("source", "end.*")
    )
    within = F.sum("words").over(Window.partitionBy("source").orderBy("order")) - F.col("words")
    cuts = sized.join(ends, ["source", "slot"]).withColumn("within", within).where("within < left")
    found = {r.source: (r.slot, r.order) for r in cuts.groupBy("source").agg(F.first("slot").alias("slot"), F.max("order").alias("order")).collect()}
    return [(k, n, math.floor(n), *found.get(k, (-1, 0))) for k, n in passes.items()]
