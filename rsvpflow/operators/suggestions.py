"""Suggestions from who answered for what: related groups, and upcoming events for members."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.functions.time import to_utc
from rsvpflow.operators.keyed import event_details

MEMBERSHIP_FIELDS = ("member.member_id", "group.group_id")
#: Memberships for each task that compares groups. Their square root sets the number of blocks.
TASK_MEMBERSHIPS = 100_000


def related_groups(rsvps: DataFrame, top: int = 10) -> DataFrame:
    """For each group, the ``top`` groups whose members overlap most with its own.

    ``shared`` counts the members in both groups; ``similarity`` divides it by the members in at least
    one. Ties go to the smaller id; groups that share no member are never related.

    A member of very many groups links them all, so pairs of groups are never stored or shuffled. The
    groups are dealt into blocks, every two blocks are compared in one task, and only the best of each
    comparison go on. What is sent is each group's list of members, once or twice for every block.
    """
    members = rsvps.select(F.col("group.group_id").alias("group_id"), F.col("member.member_id").alias("member_id"))
    groups = members.dropna().distinct().groupBy("group_id").agg(F.collect_list("member_id").alias("members")).checkpoint()
    memberships = groups.agg(F.sum(F.size("members"))).first()[0] or 0
    blocks = math.ceil(math.sqrt(memberships / TASK_MEMBERSHIPS)) or 1
    own, every = F.pmod(F.xxhash64("group_id"), F.lit(blocks)), F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))
    left = groups.select("*", own.alias("block"), every.alias("other"))
    right = groups.select("*", every.alias("block"), own.alias("other"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        return most_similar(left, right, top)

    found = left.groupBy("block", "other").cogroup(right.groupBy("block", "other")).applyInArrow(
        compare, "group_id long, related_id long, shared long, similarity double"
    )
    order = Window.partitionBy("group_id").orderBy(F.desc("similarity"), "related_id")
    return (
        found.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= top)
        .select("group_id", "pos", "related_id", "shared", "similarity")
    )


def most_similar(groups: pa.Table, others: pa.Table, top: int) -> pa.Table:
    """For each of the groups, the ``top`` of the others that are most similar to it."""
    others = others.sort_by("group_id")
    ids, (theirs, first) = others["group_id"].to_numpy(), _lists(others["members"])
    sizes = np.diff(first)
    # The others of each member, as places in ids, stand together.
    order = np.argsort(theirs, kind="stable")
    places = np.repeat(np.arange(len(ids)), sizes)[order]
    known, begin = np.unique(theirs[order], return_index=True)
    begin = np.append(begin, len(theirs))
    members, first = _lists(groups["members"])
    at = np.searchsorted(known, members)
    both = np.append(known, 0)[at] == members
    both &= at < len(known)
    found = {"group_id": [], "related_id": [], "shared": [], "similarity": []}
    for group, a, b in zip(groups["group_id"].to_pylist(), first[:-1], first[1:], strict=True):
        here = at[a:b][both[a:b]]
        if not len(here):
            continue
        n = begin[here + 1] - begin[here]
        entries = np.arange(n.sum()) + np.repeat(begin[here] - np.cumsum(n) + n, n)
        shared = np.bincount(places[entries], minlength=len(ids))
        itself = np.searchsorted(ids, group)
        if itself < len(ids) and ids[itself] == group:
            shared[itself] = 0
        related = np.flatnonzero(shared)
        shared = shared[related]
        similarity = shared / (b - a + sizes[related] - shared)
        if len(related) > top:
            best = similarity >= np.partition(similarity, -top)[-top]
            related, shared, similarity = related[best], shared[best], similarity[best]
        best = np.lexsort((related, -similarity))[:top]
        found["group_id"].append(np.full(len(best), group))
        found["related_id"].append(ids[related[best]])
        found["shared"].append(shared[best])
        found["similarity"].append(similarity[best])
    types = {"similarity": np.float64}
    return pa.table({c: np.concatenate([np.zeros(0, types.get(c, np.int64)), *parts]) for c, parts in found.items()})


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and where each list begins."""
    sizes = pc.list_value_length(column).to_numpy()
    return pc.list_flatten(column).to_numpy(), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _rank(*order: Column, by: str) -> Column:
    return F.row_number().over(Window.partitionBy(by).orderBy(*order))


def recommend_events(rsvps: DataFrame, as_of: datetime | str, top: int = 10) -> DataFrame:
    """The ``top`` upcoming events for every member, learned from the records before ``as_of``.

    An event scores by its number of members. If members answer for events of the same group more
    often than chance would have it, the events of a member's own groups score higher by that factor.
    Events that the member has answered for are never recommended.

    Only the best events can reach a member: of all upcoming events, and of those in each of the
    member's groups, the first ``top`` plus as many as the member has answered for there. This gives
    the same result as scoring every event for every member. ``rsvps`` is read several times, so it
    should be stored.
    """
    before = int(to_utc(as_of).timestamp() * 1000)
    # Tables that grow with the members or events are joined by sorting. Spark takes them for small, as
    # it guesses their size from the log's compressed files, and would send them whole to every executor.
    known = rsvps.where(F.col("mtime") < before)
    upcoming = event_details(known).where(F.col("event_time") > F.lit(to_utc(as_of))).select("event_id")
    answers = known.select(
        F.col("member.member_id").alias("member_id"),
        F.col("event.event_id").alias("event_id"),
        F.col("group.group_id").alias("group_id"),
    )
    members = answers.select("member_id").dropna().distinct()
    answered = answers.select("member_id", "event_id").dropna().distinct()
    popularity = answered.groupBy("event_id").agg(F.count("*").alias("n"))
    events = upcoming.join(popularity.hint("merge"), "event_id", "left").select("event_id", F.coalesce("n", F.lit(0)).alias("n")).checkpoint()
    answered = answered.join(events.select("event_id").hint("merge"), "event_id", "left_semi").checkpoint()

    counts = members.join(answered.groupBy("member_id").agg(F.count("*").alias("seen")).hint("merge"), "member_id", "left")
    counts = counts.select("member_id", (F.coalesce("seen", F.lit(0)) + top).alias("needed"))
    most = counts.agg(F.max("needed")).first()[0] or 0
    best = events.orderBy(F.desc("n"), "event_id").limit(most)
    best = best.withColumn("all", F.lit(1)).withColumn("rank", _rank(F.desc("n"), F.col("event_id"), by="all")).drop("all")
    popular = counts.select("member_id", F.explode(F.sequence(F.lit(1), F.col("needed").cast("int"))).alias("rank")).join(best, "rank")

    own = answers.dropna().distinct().groupBy("member_id", "group_id").agg(F.count("*").alias("n_events"))
    factor = same_group_factor(own)
    places = answers.select("group_id", "event_id").dropna().distinct().join(events.hint("merge"), "event_id")
    ranked = places.withColumn("rank", _rank(F.desc("n"), F.col("event_id"), by="group_id"))
    wanted = own.select("member_id", "group_id", F.explode(F.sequence(F.lit(1), (F.col("n_events") + top).cast("int"))).alias("rank"))
    familiar = wanted.join(ranked.hint("merge"), ["group_id", "rank"])

    scored = popular.select("member_id", "event_id", F.col("n").cast("double").alias("score")).unionByName(
        familiar.select("member_id", "event_id", (F.col("n") * factor).alias("score"))
    )
    return (
        scored.groupBy("member_id", "event_id").agg(F.max("score").alias("score"))
        .join(answered.hint("merge"), ["member_id", "event_id"], "left_anti")
        .withColumn("pos", _rank(F.desc("score"), F.col("event_id"), by="member_id")).where(F.col("pos") <= top)
        .select("member_id", "pos", "event_id", "score")
    )


def same_group_factor(own: DataFrame) -> float:
    """How much likelier two events of one member are of the same group than two events of any
    members; at least 1. ``own`` has the events (``n_events``) per member and group."""
    n = F.col("n_events").cast("double")
    members = own.groupBy("member_id").agg(F.sum(n).alias("all"), F.sum(n * (n - 1)).alias("same"))
    same, pairs, total = members.agg(F.sum("same"), F.sum(F.col("all") * (F.col("all") - 1)), F.sum("all")).first()
    if not pairs:
        return 1.0
    groups = own.groupBy("group_id").agg(F.sum(n).alias("all"))
    chance = groups.agg(F.sum(F.pow(F.col("all") / total, F.lit(2)))).first()[0]
    return max(1.0, same / pairs / chance)
