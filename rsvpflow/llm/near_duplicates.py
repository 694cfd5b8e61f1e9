"""Near-duplicate documents by HyperMinHash registers, confirmed on whole shingle sets.

Each document's set of word shingles is summarised by registers. A register holds the smallest
value that one hash function gives the set, shortened to its count of leading zeros and ten bits of
mantissa. Every register has its own hash function, so that short documents leave none empty.
Registers are cut into bands; documents that agree on a band become candidates. The share of equal
registers, corrected for chance collisions of shortened values, estimates the Jaccard similarity
and drops hopeless candidates; the others are confirmed on their full sets.

Large groups of copies: equal sets are one node from the start. In each band, members are first
compared with one centre, so the number of pairs grows with the number of documents. Only members
that are still apart from their band's largest component are then compared with all others. That is
done in blocks of bounded size, each with an index of its shingles, so that pairs that are not quite
similar enough, of which a large group can have very many, are counted in place and never written.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.arrow import map_batches
from rsvpflow.llm.components import connected_components, free_shuffles, joined_components
from rsvpflow.llm.stored import stored
from rsvpflow.llm.words import distinct_shingles, find_words, mix, text_slices
from rsvpflow.session import shared_dir

#: Forty bands of six registers find a pair of similarity 0.75 with probability 0.9996, one of 0.8
#: with 0.999995. Within a group of copies most members have many chances.
BANDS, ROWS = 40, 6
MANTISSA_BITS = 10
#: Candidates are confirmed if their estimate is within this of the threshold (five deviations).
ESTIMATE_SLACK = 0.15
#: Pairs up to which the ids they name are broadcast (at most 16 MB).
BROADCAST_PAIRS = 1_000_000
#: Shingles in a block of a band's members, on average, unless one text has more.
BLOCK_SHINGLES = 1 << 17

_rng = np.random.default_rng(1729)
_FACTORS = _rng.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def compress(minima: np.ndarray) -> np.ndarray:
    """Leading-zero count and mantissa bits of 32-bit values, as a float's exponent and fraction."""
    bits = np.maximum(minima, 1).astype(np.float32).view(np.uint32) >> np.uint32(23 - MANTISSA_BITS)
    return (bits - np.uint32(127 << MANTISSA_BITS)).astype(np.uint16)


def registers(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of registers for each non-empty set hashes[first[i]:first[i + 1]]."""
    begin = first[:-1][np.diff(first) > 0]
    out = np.empty((len(begin), BANDS * ROWS), np.uint16)
    if len(begin):
        values = (hashes >> np.uint64(32)).astype(np.uint32)
        for k in range(BANDS * ROWS):
            out[:, k] = compress(np.minimum.reduceat(values * _FACTORS[k] + _SHIFTS[k], begin))
    return out


def estimated_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers, less the equal registers that chance would give."""
    chance = size_a * size_b / (size_a + size_b) ** 2 / (2 * np.log(2)) / 2**MANTISSA_BITS
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def shingle_sketches(docs: DataFrame, n: int) -> DataFrame:
    """id, number of distinct shingles, hash of the whole set and registers (null if empty)."""

    def sketch(batch: pa.RecordBatch) -> dict:
        hashes, first = distinct_shingles(find_words(batch["text"], lower=True), n)
        size = np.diff(first)
        low, high = (np.concatenate([[0], np.cumsum(mix(hashes, k), dtype=np.uint64)]).astype(np.uint64) for k in (1, 2))
        rows = iter(registers(hashes, first))
        return {
            "id": batch["id"],
            "size": pa.array(size, pa.int64()),
            "low": pa.array((low[first[1:]] - low[first[:-1]]).view(np.int64)),
            "high": pa.array((high[first[1:]] - high[first[:-1]]).view(np.int64)),
            "registers": pa.array([next(rows).tobytes() if s else None for s in size], pa.binary()),
        }

    return map_batches(docs, sketch, "id long, size long, low long, high long, registers binary", "text")


def _bands(sets: DataFrame) -> DataFrame:
    def cut(batch: pa.RecordBatch) -> dict | None:
        rows = np.frombuffer(b"".join(batch["registers"].to_pylist()), np.uint16).reshape(-1, BANDS, ROWS)
        keys = np.broadcast_to(mix(np.arange(BANDS, dtype=np.uint64), 3), rows.shape[:2])
        for k in range(ROWS):
            keys = mix(keys ^ rows[:, :, k].astype(np.uint64), k)
        return {"band": pa.array(keys.reshape(-1).view(np.int64)), "node": pa.array(np.repeat(batch["node"].to_numpy(), BANDS))}

    return map_batches(sets.select("node", "registers"), cut, "band long, node long")


def _close(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose registers do not rule the similarity out."""

    def keep(batch: pa.RecordBatch) -> dict | None:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, BANDS * ROWS) for c in ("ra", "rb"))
        near = estimated_jaccard(a, b, batch["na"].to_numpy(), batch["nb"].to_numpy()) >= similarity - ESTIMATE_SLACK
        return {c: batch[c].filter(pa.array(near)) for c in ("a", "b")}

    for side in "ab":
        pairs = pairs.join(
            sets.select(F.col("node").alias(side), F.col("registers").alias(f"r{side}"), F.col("size").cast("double").alias(f"n{side}")), side
        )
    return map_batches(pairs.select("a", "b", "ra", "rb", "na", "nb"), keep, "a long, b long")


def _confirmed(pairs: DataFrame, docs: DataFrame, n: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    percent = round(100 * similarity)

    def check(batch: pa.RecordBatch) -> dict | None:
        kept = []
        for i, j in text_slices(batch["ta"]):
            part = batch.slice(i, j - i)
            (ha, fa), (hb, fb) = (distinct_shingles(find_words(part[c], lower=True), n) for c in ("ta", "tb"))
            for k in range(j - i):
                both = np.concatenate([ha[fa[k] : fa[k + 1]], hb[fb[k] : fb[k + 1]]])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                kept.append(len(both) > 0 and 100 * shared >= percent * (len(both) - shared))
        return {c: batch[c].filter(pa.array(kept, pa.bool_())) for c in ("a", "b")}

    pairs = stored(pairs)
    docs = _named(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), pairs.count() <= BROADCAST_PAIRS)
    for side in "ab":
        pairs = pairs.join(docs.select(F.col("id").alias(side), F.col("text").alias(f"t{side}")), side)
    return map_batches(pairs.select("a", "b", "ta", "tb"), check, "a long, b long", "tb")


def _named(docs: DataFrame, ids: DataFrame, few: bool) -> DataFrame:
    """The documents with these ids; the others are dropped where they are read if the ids are few
    enough to be sent everywhere."""
    return docs.join(F.broadcast(ids) if few else ids, "id", "left_semi")


def _similar_across(opened: DataFrame, sets: DataFrame, docs: DataFrame, n: int, similarity: float) -> DataFrame:
    """Pairs (a, b) of a band's members that lie in different components and are about similar enough.

    Every member outside the band's largest component meets all members. Shingles are shortened to 32
    bits, so the pairs still need confirming; a small allowance makes sure that none is missed.
    """
    least = similarity - 0.01

    def shorten(batch: pa.RecordBatch) -> dict:
        hashes, first = distinct_shingles(find_words(batch["text"], lower=True), n)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        return {"node": batch["id"], "shingles": pa.array([short[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())}

    def compare(batch: pa.RecordBatch) -> dict:
        found = []
        for members, largest in zip(batch["members"], batch["largest"].to_numpy(), strict=True):
            node, component, apart = (members.values.field(c).to_numpy(zero_copy_only=False) for c in ("node", "component", "apart"))
            sets = [np.frombuffer(x, np.uint32) for x in members.values.field("shingles").to_pylist()]
            size, whole = np.array([len(x) for x in sets]), np.flatnonzero(~apart)
            # The index: all members' shingles in order, and whose each is.
            values, owner = np.concatenate([sets[i] for i in whole] or [np.zeros(0, np.uint32)]), np.repeat(whole, size[whole])
            order = np.argsort(values)
            values, owner = values[order], owner[order]
            for i in np.flatnonzero(apart):
                begin, end = np.searchsorted(values, sets[i]), np.searchsorted(values, sets[i], "right")
                hits = end - begin
                places = np.arange(hits.sum()) + np.repeat(begin - np.cumsum(hits) + hits, hits)
                shared = np.bincount(owner[places], minlength=len(sets))
                near = (shared > 0) & (shared >= least * (size + size[i] - shared)) & (component != component[i])
                found += [(node[i], node[j]) for j in np.flatnonzero(near & ((component == largest) | (component > component[i])))]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return {"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])}

    opened = stored(opened.select("band", "node", "component", "largest", (F.col("component") != F.col("largest")).alias("apart")))
    nodes = stored(opened.select(F.col("node").alias("id")).distinct())
    shingles = map_batches(_named(docs, nodes, nodes.count() <= BROADCAST_PAIRS), shorten, "node long, shingles binary", "text")
    blocks = (
        opened.join(sets.select("node", "size"), "node").groupBy("band")
        .agg(*[F.ceil(F.sum(size) / BLOCK_SHINGLES).cast("int").alias(c) for c, size in (("rows", F.expr("if(apart, size, 0)")), ("columns", F.col("size")))])
    )
    placed = opened.join(blocks, "band").withColumn("hash", F.xxhash64("node"))
    numbers = {c: F.sequence(F.lit(0), F.col(c) - 1) for c in ("rows", "columns")}
    own = {c: F.pmod("hash", F.col(c)).cast("int") for c in ("rows", "columns")}
    names = ["band", "largest", "node", "component"]
    everyone = placed.select(*names, F.lit(False).alias("apart"), own["columns"].alias("column"), F.explode(numbers["rows"]).alias("row"))
    others = placed.where("apart").select(*names, "apart", F.explode(numbers["columns"]).alias("column"), own["rows"].alias("row"))
    groups = (
        everyone.unionByName(others).join(shingles, "node").groupBy("band", "largest", "row", "column")
        .agg(F.collect_list(F.struct("node", "component", "apart", "shingles")).alias("members"))
    )
    return map_batches(groups.select("largest", "members"), compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, similarity: float = 0.75) -> DataFrame:
    """Group documents linked by a Jaccard similarity of word n-shingles of at least `similarity`.

    Letters A-Z count as a-z. A text with fewer than n words is one shingle; one without words, or
    null, has none and is linked with nothing. Returns one row for each input row: id, n_shingles,
    component_id (smallest id reachable through links, itself included) and kept (true for that
    smallest document). A null id gets a null component and is kept; rows that share an id are one
    document. Other input columns are ignored.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = shingle_sketches(docs, n).checkpoint()
    sets = (
        sketches.where("size > 0 AND id IS NOT NULL").groupBy("low", "high")
        .agg(F.min("id").alias("node"), F.first("size").alias("size"), F.first("registers").alias("registers"))
        .checkpoint()
    )
    bands = _bands(sets)
    centres = bands.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("last != centre")
    # Only bands that several sets share matter from here on.
    shared = stored(bands.join(centres.select("band", "centre"), "band"))

    def links(pairs: DataFrame) -> DataFrame:
        confirmed = stored(_confirmed(_close(pairs.where("a != b").distinct(), sets, similarity), docs, n, similarity).distinct())
        free_shuffles(docs.sparkSession)
        return confirmed

    found = links(shared.select(F.col("node").alias("a"), F.col("centre").alias("b")))
    components = connected_components(found)
    sizes = components.groupBy("component").agg(F.count("*").alias("n"))
    members = (
        shared.join(components.join(sizes, "component"), "node", "left")
        .select("band", "node", F.coalesce("component", "node").alias("component"), F.coalesce("n", F.lit(1)).alias("n"))
    )
    split = (
        members.groupBy("band")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.max(F.struct("n", "component")).alias("to"))
        .where("least != most").select("band", F.col("to.component").alias("largest"))
    )
    pairs = _similar_across(members.join(split, "band"), sets, docs, n, similarity)
    more = links(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    if not more.isEmpty():
        components = joined_components(components, more)
    return (
        sketches.join(sets.select("low", "high", "node"), ["low", "high"], "left")
        .join(components, "node", "left")
        .select(
            F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
            F.when(F.col("id").isNotNull() & (F.col("size") > 0), F.coalesce("component", "node")).otherwise(F.col("id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
