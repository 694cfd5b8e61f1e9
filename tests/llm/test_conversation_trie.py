"""The trie of conversations against a plain-Python trie of all openings, on made-up turns."""

import hashlib
import random

import pytest

from rsvpflow.llm import conversation_trie as module
from rsvpflow.llm.conversation_trie import Trie, conversation_trie

TURNS = "conv_id long, turn int, role string, text string, depth int"


def openings(conversations):
    """What each opening should give, by brute force."""
    nodes = {}
    for name, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(name)
    rows = set()
    for node, names in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        inner = {n[:-1] for n in nodes if n}
        ends = sorted(n for n in names if conversations[n] == node)
        rows.add((
            min(names), len(node), min(nodes[node[:-1]]) if node else None, len(names), sum(n[:-1] == node for n in nodes if n),
            sum(n not in inner for n in below), sum((len(nodes[n]) - 1) * len(n[-1][1].split()) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("limits", [{}, {"BLOCK_IDS": 2, "MANY_CHILDREN": 1}])
def test_openings_equal_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(module, name, value)
    rng = random.Random(5)
    # Made-up turns: few different ones, so that many openings are shared.
    conversations = {
        i: tuple((rng.choice(["user", ""]), " ".join(["w"] * rng.randrange(3))) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))) for i in range(1, 140)
    }
    conversations |= {i: (("user", "hello there"),) * 3 for i in range(200, 260)} | {300: (("user", "long"),) * 70}
    rows = [(i, t or None, r or None, x or None, 7) for i, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 0, "user", "belongs to none", 7))
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = conversation_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {tuple(r) for r in found} == openings(conversations)


def test_no_conversations_have_no_openings(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_search_finds_the_deepest_node():
    rng = random.Random(8)
    for _ in range(300):
        paths = [tuple(rng.randrange(3) for _ in range(rng.randrange(12))) for _ in range(rng.randrange(1, 20))]
        keys, places = [], []
        for p in paths:
            places.append(len(keys))
            keys += [hash((0, *p[:d])) for d in range(len(p) + 1)]
        trie = Trie(keys)
        for i, (p, place) in enumerate(zip(paths, places)):
            trie.insert(place, len(p), i)
            for q, other in zip(paths, places):
                at = trie.deepest(other, len(q))
                ends = [n.end for n in trie.nodes if keys[n.path + n.end] == hash((0, *q[: n.end])) and n.end <= len(q)]
                assert at.end == max(ends)
        trie.add_up()
        assert trie.root.count == len(paths) and trie.root.smallest == 0
