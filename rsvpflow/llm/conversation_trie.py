"""The trie of all conversations' openings: how many share each, and what computing it once would save.

A task puts its conversations, a batch at a time, into a z-fast trie: nodes with one way on are joined
to one, and a hash table finds each by the hash of its path cut at a handle depth, the number in the
node's span that most powers of two divide. So the node at which a conversation leaves the trie is found
by a binary search over depths. The nodes are then expanded to one row per depth, and Spark adds up the
rows of all batches by the hash of their path.

Sums over subtrees need no walk. Every node belongs to its smallest conversation, whose nodes form one
stretch down to its end; each such conversation adds its stretch to all its openings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.arrow import map_batches
from rsvpflow.llm.words import mix, span_sums
from rsvpflow.session import new_run_dir

#: Conversation ids written out together before a node's ids are hashed in order.
BLOCK_IDS = 1000
#: A node is wide if it has more children than this, or than one in WIDE_NODES of all nodes. So there are
#: at most WIDE_NODES of them, and their list is safe to broadcast.
MANY_CHILDREN = 1000
WIDE_NODES = 100_000
NODE = "h1 long, h2 long, p1 long, p2 long, depth long, words long, conv_id long, n_convs long, longer boolean"


def handle_depth(above: int, end: int) -> int:
    """The number in (above, end] that the highest power of two divides."""
    return end & (-1 << (above ^ end).bit_length() - 1)


class Node:
    """A span of depths (above, end] with one way on; its path is the keys from place `path` on."""

    __slots__ = ("path", "above", "end", "parent", "children", "count", "smallest")

    def __init__(self, path: int, above: int, end: int, parent: Node | None):
        self.path, self.above, self.end, self.parent = path, above, end, parent
        self.children: dict[int, Node] = {}
        self.count, self.smallest = 0, None


class Trie:
    """A z-fast trie over paths in one list of keys; key d of a path stands for its first d turns."""

    def __init__(self, keys: list[int]):
        self.keys, self.root, self.nodes, self.handles = keys, Node(0, -1, 0, None), [], {}
        self.nodes.append(self.root)

    def _add(self, path: int, above: int, end: int, parent: Node) -> Node:
        node = Node(path, above, end, parent)
        self.nodes.append(node)
        parent.children[self.keys[path + above + 1]] = node
        self.handles[self.keys[path + handle_depth(above, end)]] = node
        return node

    def deepest(self, path: int, length: int) -> Node:
        """The deepest node whose whole path opens this one."""
        keys, node, low, high = self.keys, self.root, 0, length
        while low < high:
            middle = handle_depth(low, high)
            found = self.handles.get(keys[path + middle])
            if found is None:
                high = middle - 1
            elif found.end <= length and keys[path + found.end] == keys[found.path + found.end]:
                node, low = found, found.end
            else:
                return found.parent
        return node

    def insert(self, path: int, length: int, name: int) -> None:
        keys, node = self.keys, self.deepest(path, length)
        if length > node.end and (child := node.children.get(keys[path + node.end + 1])):
            low, high = node.end + 1, min(length, child.end)
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if keys[path + middle] == keys[child.path + middle] else (low, middle - 1)
            del self.handles[keys[child.path + handle_depth(node.end, child.end)]]
            node = self._add(child.path, node.end, low, node)
            child.above, child.parent = low, node
            node.children[keys[child.path + low + 1]] = child
            self.handles[keys[child.path + handle_depth(low, child.end)]] = child
        if length > node.end:
            node = self._add(path, node.end, length, node)
        node.count += 1
        node.smallest = name if node.smallest is None else min(node.smallest, name)

    def add_up(self) -> None:
        """Give every node the count and the smallest name of all paths through it."""
        for node in sorted(self.nodes[1:], key=lambda n: -n.end):
            node.parent.count += node.count
            if node.parent.smallest is None or node.smallest < node.parent.smallest:
                node.parent.smallest = node.smallest


def paths_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both hashes of every opening of a batch's conversations, and where each conversation's begin."""
    turns = np.concatenate([[0], np.cumsum(np.asarray(batch["a"].value_lengths(), np.int64))])
    first = turns + np.arange(len(turns))
    begin = np.repeat(turns[:-1], np.diff(first))
    end = begin + np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))
    hashes = [mix(span_sums(np.asarray(batch[c].flatten()).view(np.uint64), begin, end), 1).view(np.int64) for c in "ab"]
    return *hashes, first


def list_nodes(batch: pa.RecordBatch) -> dict:
    """One row for each depth of each node of a batch's trie."""
    h1, h2, first = paths_of(batch)
    trie = Trie([(x << 64) ^ y for x, y in zip(h1.tolist(), h2.tolist(), strict=True)])
    for name, path, end in zip(batch["conv_id"].to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
        trie.insert(path, end - path - 1, name)
    trie.add_up()
    words = np.zeros(len(h1), np.int64)
    words[np.setdiff1d(np.arange(len(h1)), first[:-1], assume_unique=True)] = np.asarray(batch["words"].flatten())
    sizes = [n.end - n.above for n in trie.nodes]
    depth = np.concatenate([np.arange(n.above + 1, n.end + 1) for n in trie.nodes])
    place = np.repeat([n.path for n in trie.nodes], sizes) + depth
    inner = np.repeat([bool(n.children) for n in trie.nodes], sizes) | (depth < np.repeat([n.end for n in trie.nodes], sizes))
    above = np.maximum(place - 1, 0)
    return {
        "h1": h1[place], "h2": h2[place], "p1": h1[above], "p2": h2[above], "depth": depth, "words": words[place],
        "conv_id": np.repeat([n.smallest for n in trie.nodes], sizes), "n_convs": np.repeat([n.count for n in trie.nodes], sizes), "longer": inner,
    }


def list_shares(batch: pa.RecordBatch) -> dict:
    """What each conversation's own stretch adds to each of its openings."""
    h1, h2, first = paths_of(batch)
    lengths = np.diff(first)
    depth = np.arange(first[-1]) - np.repeat(first[:-1], lengths)
    start = np.repeat(np.asarray(batch["start"]), lengths)
    saved = np.zeros(len(h1) + 1, np.int64)
    saved[:-1][depth >= start] = np.asarray(batch["saved"].flatten())
    rest = np.cumsum(saved[::-1])[::-1]
    last = depth + 1 == np.repeat(lengths, lengths)
    return {
        "h1": h1, "h2": h2, "leaves": np.repeat(np.asarray(batch["leaf"]).astype(np.int64), lengths),
        "saved": rest[:-1] - np.repeat(rest[first[1:]], lengths), "children": (~last & (depth + 1 >= start)).astype(np.int64),
    }


def list_ends(batch: pa.RecordBatch) -> dict:
    """The node at which each conversation ends."""
    h1, h2, first = paths_of(batch)
    return {"h1": h1[first[1:] - 1], "h2": h2[first[1:] - 1], "conv_id": batch["conv_id"]}


def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids; its blocks arrive one behind the other, in order."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for *key, ids in zip(*[batch[c].to_pylist() for c in ("h1", "h2", "ids")], strict=True):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(("h1", "h2", "ends_sha256"), d, strict=True)) for d in done], ENDS)
    if node:
        yield pa.RecordBatch.from_pylist([{"h1": node[0], "h2": node[1], "ends_sha256": digest.hexdigest()}], ENDS)


ENDS = pa.schema([("h1", pa.int64()), ("h2", pa.int64()), ("ends_sha256", pa.string())])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in turns (conv_id, turn, role, text).

    An opening is the first `depth` turns, by role and text; the empty one (depth 0) is the root. Turns stand
    in order of turn, null first, equal ones in a fixed order of their own; null roles and texts are empty.
    Conversations without turns can be named in conversations (conv_id). Rows without a conv_id are left out,
    other columns ignored; no conversations give no rows.

    conv_id is the smallest conversation with the opening and parent_conv_id that of the opening without the
    last turn; n_convs, n_children and n_leaves count the conversations, the openings one turn longer, and the
    longest openings below (or the opening itself). saved_tokens adds up, over the opening and all longer
    ones, the words of the last turn for every conversation but one. ends_sha256 hashes the ids, ascending and
    joined by commas, of the conversations that end here.

    Openings are told apart by 128-bit hashes. A task holds 24 bytes for each turn of a conversation.
    """
    spark, root = turns.sparkSession, new_run_dir(turns.sparkSession, "trie")

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")
    hashed = turns.select(F.col("conv_id").cast("long"), F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"), words).alias("t"))
    if conversations is not None:
        hashed = hashed.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    chains = hashed.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    chains = store(chains.select("conv_id", "t.a", "t.b", "t.words"), "chains")

    node = ("h1", "h2")
    nodes = map_batches(chains, list_nodes, NODE).groupBy(*node).agg(
        *[F.min(c).alias(c) for c in ("p1", "p2", "depth", "words", "conv_id")], F.sum("n_convs").alias("n_convs"), F.max("longer").alias("longer")
    )
    nodes = store(nodes, "nodes")
    saved = F.transform(F.sort_array(F.collect_list(F.struct("depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved")))), lambda s: s["saved"])
    stretches = nodes.groupBy("conv_id").agg(F.min("depth").alias("start"), saved.alias("saved"), F.max(~F.col("longer")).alias("leaf"))
    shares = map_batches(
        chains.select("conv_id", "a", "b").join(stretches, "conv_id"),
        list_shares, "h1 long, h2 long, leaves long, saved long, children long",
    )
    sums = shares.groupBy(*node).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"), F.sum("children").alias("n_children"))
    nodes = store(nodes.join(sums, [*node]), "summed")

    block = F.floor(F.col("conv_id") / BLOCK_IDS).alias("block")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    ends = map_batches(chains.select("conv_id", "a", "b"), list_ends, "h1 long, h2 long, conv_id long").groupBy(*node, block).agg(ids)
    ends = ends.repartition(*node).sortWithinPartitions(*node, "block").mapInArrow(hash_ids, "h1 long, h2 long, ends_sha256 string")

    # Wide nodes go to every task; their children then look
    # for their own hash in the join with all other nodes, so that they don't meet in one task.
    parents = nodes.where("n_children > 0").select(F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("conv_id").alias("parent"), "n_children")
    many = F.lit(max(MANY_CHILDREN, nodes.count() // WIDE_NODES))
    wide = parents.where(F.col("n_children") > many).select("p1", "p2", F.col("parent").alias("wide"))
    narrow = parents.where(F.col("n_children") <= many).select(F.col("p1").alias("k1"), F.col("p2").alias("k2"), "parent")
    found = nodes.join(F.broadcast(wide), ["p1", "p2"], "left")
    own = F.col("wide").isNotNull() | (F.col("depth") == 0)
    found = found.withColumns({"k1": F.when(own, F.col("h1")).otherwise(F.col("p1")), "k2": F.when(own, F.col("h2")).otherwise(F.col("p2"))})
    return found.join(narrow, ["k1", "k2"], "left").join(ends, [*node], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("wide", "parent")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
