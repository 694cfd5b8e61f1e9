"""Text operators against brute force on small, made-up rows, odd ones included."""

import json
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_leaks, keep_one_of_each_group, remove_passages
from rsvpflow.llm import suffix_tree
from rsvpflow.llm.components import connected_components, joined_components
from rsvpflow.llm.contamination import find_contained
from rsvpflow.llm.licenses import find_licences
from rsvpflow.llm.main_text import extract_main_text, parse
from rsvpflow.llm.mixing import mix_sources
from rsvpflow.llm.near_duplicates import near_duplicates
from rsvpflow.llm.quality import score_quality
from rsvpflow.llm.repeated_passages import _pieces, _recurring_anchors, remove_repeated_passages
from rsvpflow.llm.suffix_tree import score_texts
from rsvpflow.llm.token_counts import Counting, count_tokens
from rsvpflow.llm.top_k import top_inner_products
from rsvpflow.session import shared_dir

DOCS = "doc_id long, text string, source string, size int, text_2 string"


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(400)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    base = words(1, 120)
    near = [" ".join([*base[:i], "CHANGED", *base[i + 1 :]]) for i in range(5, 115, 10)]
    shared = words(2, 50)
    mixed = [" ".join([*words(10 + i, 30), *shared, *words(50 + i, 30)]) for i in range(6)]
    odd = [None, "", "  \n\t", "one", "one", "x" * 5000, "same " * 90, "a b c d", "A B C D"]
    return [(i, t, f"s{i % 3}" if i % 7 else None, i, "x") for i, t in enumerate([" ".join(base), *near, *mixed, *odd, " ".join(base)])]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, DOCS)


def shingles(text, n=5):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())


def test_near_duplicates_equal_all_pairs(docs, corpus):
    sets = {r[0]: shingles(r[1]) for r in corpus}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if sets[a] and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert all(r.n_shingles == len(sets[i]) and r.kept == (group[i] == i) for i, r in got.items())


def test_one_row_of_each_group_stays_whole(spark):
    once, twice, other = (" ".join(words(seed, 60)) for seed in (70, 71, 72))
    rows = [(1, twice), (1, twice), (2, once), (2, twice), (None, other), (None, other), (None, None)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = remove_passages(spark, keep_one_of_each_group(spark, docs, ""), "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, twice), (2, once), (None, other), (None, None)])


def test_leaks_go_row_by_row(spark, tmp_path):
    # Made-up item and documents; ids are null and shared.
    item = "one two three four five six seven"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"so {item} then"), (5, item), (5, "a clean text with words enough"), (None, None)], "doc_id long, text string")
    left = {tuple(r) for r in drop_leaks(spark, docs, str(tmp_path)).collect()}
    assert left == {(5, "a clean text with words enough"), (None, None)}


def test_repeated_passages_equal_all_windows(docs, corpus):
    split = {r[0]: (r[1] or "").encode().split() for r in corpus}
    seen = Counter(tuple(w[i : i + 35]) for w in split.values() for i in range(len(w) - 34))
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for key, w in split.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert got[key].n_removed == len(gone)
        if gone:
            assert got[key].text == b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
        else:
            assert got[key].text == corpus[key][1]


def test_passages_that_overlap_shorter_repeats(spark):
    """Repeats under 35 words mark stretches too; they must not bring back words of a longer repeat beside them."""
    made_up = []
    for k in range(60):
        words = [f"w{k}x{i}" for i in range(100)]
        made_up += [words, [*words[:45], f"end{k}"], [f"begin{k}", *words[25 + k % 20 : 58 + k % 20]]]
    seen = Counter(tuple(w[i : i + 35]) for w in made_up for i in range(len(w) - 34))
    found = remove_repeated_passages(spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(made_up)], "doc_id long, text string"))
    for row in found.collect():
        w = made_up[row.doc_id]
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert row.text.split() == [x for i, x in enumerate(w) if i not in gone]


def test_pieces_need_one_python_process_per_task(docs):
    keyed = docs.select("text", F.xxhash64("doc_id").alias("key"))
    plan = _pieces(keyed, _recurring_anchors(keyed, 35), 35)._jdf.queryExecution().sparkPlan().toString()
    above = []  # (depth, whether it runs Python) of the steps above a line
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [step for step in above if step[0] < depth]
        python = "MapInArrow" in line
        assert not (python and any(p for _, p in above[-2:])), plan
        above.append((depth, python))
    assert plan.count("MapInArrow") == 3


def test_contained_items_equal_all_pairs(spark, docs, corpus):
    items = [(1, " ".join(words(2, 50)[5:40])), (2, "a b c d"), (3, None), (4, ""), (5, " ".join(words(99, 30)))]
    found = find_contained(docs, spark.createDataFrame(items, "item_id int, text string"))
    want = {(r[0], i) for r in corpus for i, t in items if shingles(t) and len(shingles(t) & shingles(r[1])) >= 0.75 * len(shingles(t))}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want != set()


def test_mixing_uses_every_document_and_keeps_to_budgets(docs, corpus):
    got = mix_sources(docs, max_repeats=2.0).collect()
    uses = Counter(r.doc_id for r in got)
    assert set(uses) == {r[0] for r in corpus} and max(uses.values()) <= 2
    assert all(0 <= r.position <= 1 for r in got)


def test_scores_and_tokens_of_odd_texts(spark, docs, corpus):
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in score_quality(docs, labels).collect())
    assert all(0 <= r.score <= 1 for r in score_quality(docs, labels.where("quality = 1")).collect())
    got = {r.doc_id: r for r in score_texts(docs, docs).collect()}
    assert {i: r.n_tokens for i, r in got.items()} == {r[0]: len((r[1] or "").split()) + 1 for r in corpus}
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())


def test_frequent_pairs_count_in_corpora_of_any_size(spark):
    rng = random.Random(5)
    other = [(" ".join(f"w{rng.randrange(50000)}{rng.choice(['on', 'rn'])}" for _ in range(3000)),) for _ in range(100)]
    docs = spark.createDataFrame([(1, "heron lantern")], "doc_id long, text string")
    for size in (2, 100):
        texts = spark.createDataFrame([("heron lantern",)] * 12 + other[:size], "text string")
        assert score_texts(docs, texts).first().score > -1.5


def test_token_counts_equal_the_library(spark, docs, corpus):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    size = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()} == {r[0]: size(r[1]) for r in corpus}
    with open(path, encoding="utf-8") as file:
        counting = Counting(json.load(file))
    for odd in ("<|endoftext|>a<|startoftext|>", "ΑΣ ΑΣΑ İ", "it's I'LL", "日本語 👍🏽!!!", "\x00\x01 ß ﬁ", "hello" * 300):
        assert counting.text(odd) == size(odd)


def test_top_inner_products_equal_all_pairs(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)]) for i in range(300)] + [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, [0.1] * 8), (304, [0.1] * 8)]
    ints = {i: [int(256 * x // 1) for x in v] for i, v in rows if v and v[0] is not None and v[0] == v[0]}
    got = Counter(map(tuple, top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()))
    want = Counter()
    for q in (i for i in ints if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:5]
        want.update((q, n, i, -s) for n, (s, i) in enumerate(best, 1))
    assert got == want


def test_licences_are_stated_or_inherited(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", "plain"), ("a/b/y.txt", "# Licensed under the Apache License, Version 2.0.\ncode"),
        ("z/x.txt", None), (None, "Released under the MIT License."), ("a/b/LICENSE.md", "Licensed under CC BY-NC 4.0."),
    ], "path string, text string")
    got = {r.path: (r.licence, r.origin) for r in find_licences(files).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.txt": ("CC-BY-NC-4.0", "a/b"), "a/b/y.txt": ("Apache-2.0", "a/b/y.txt"),
        "z/x.txt": (None, None), "a/b/LICENSE.md": ("CC-BY-NC-4.0", "a/b/LICENSE.md"),
    }


def test_main_text_leaves_the_rest_of_the_page_out(spark):
    # A page made up for the test.
    page = """<html><head><title>No</title></head><body><div class="nav-menu"><a href=/>Home</a></div><div class="post-content"><h1>Rivers</h1>
    <p>The river rose by two metres &amp; flooded several low fields near the old mill.<p>Farmers moved their sheep to higher ground before dawn.</div>
    <div class="comments"><div class="comment"><p>I have never seen the water this high in autumn here.</p></div></div></body></html>"""
    rows = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old")], "page_id int, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(rows).collect()}
    assert got[1] == "Rivers The river rose by two metres & flooded several low fields near the old mill. Farmers moved their sheep to higher ground before dawn."
    assert got[2] == got[3] == ""


def test_text_shows_unless_an_element_around_it_is_silent():
    shown = lambda page: "".join(text for _, text in parse(page).pieces).split()
    assert shown("<html><head><title>No</title><meta charset=utf-8><body><p>one<div>two</div></body></html>") == ["one", "two"]
    assert shown("<head><title>No</title><article><p>one</article>") == shown("<head><title>No</title>one") == ["one"]
    assert shown("<body><template><div><ul><li><b>no</b></li></ul></div></template><p>one") == ["one"]


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).selectExpr("id AS a", "id - 1 AS b").union(spark.createDataFrame([(100, 101)], "a long, b long"))
    assert Counter(r.component for r in connected_components(chain).collect()) == {0: 60, 100: 2}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id int, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (near_duplicates(none), remove_repeated_passages(none), find_contained(none, items), find_contained(docs, items.where("false")), mix_sources(none), score_quality(none, labels), score_texts(none, none)):
        assert found.count() == 0
    assert score_quality(docs, labels).count() == docs.count()


def test_added_edges_join_components(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    frame = lambda e: spark.createDataFrame(e, "a long, b long")
    whole = {tuple(r) for r in connected_components(frame(edges)).select("node", "component").collect()}
    found = joined_components(connected_components(frame(edges[:120])), frame(edges[120:]))
    assert {tuple(r) for r in found.select("node", "component").collect()} == whole


def test_longer_contexts_tell_more_and_single_words_are_counted(spark):
    """A phrase of five words goes on by its first word alone, which contexts of two words can't see."""
    rng = random.Random(9)
    # Made-up texts for this test.
    texts = [" ".join(f"{w} b c d e {w}{w}" for w in rng.choices(["x", "y", "z"], k=30)) for _ in range(60)] + [None, "new words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    train = docs.where("doc_id < 40")
    long, short = (score_texts(docs, train, depth=d).where("doc_id >= 40").collect() for d in (6, 2))
    assert sum(r.score for r in long) > sum(r.score for r in short) + 100
    counts = Counter(w for t in texts[:40] for w in [*t.split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in long:
        words = [*(texts[r.doc_id] or "").split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words))


def test_scores_do_not_depend_on_parts_and_leave_no_steps(spark, docs, monkeypatch):
    scores = lambda: {r.doc_id: r.score for r in score_texts(docs, docs, depth=3).collect()}
    before = {*os.listdir(shared_dir(spark))}
    whole = scores()
    monkeypatch.setattr(suffix_tree, "PART_WORDS", 50)
    assert scores() == pytest.approx(whole)
    for name in {*os.listdir(shared_dir(spark))} - before:
        assert not name.startswith("step")


def test_texts_are_scored_in_shares(spark, monkeypatch):
    """What is sent to look up rare sequences takes more room than the texts, so only a share of it is on disk at a time."""
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(60))) for i in range(80)], "doc_id long, text string")
    scores = lambda: {r.doc_id: (r.score, r.base_score, r.n_known) for r in score_texts(docs, docs, depth=2).collect()}
    in_place, sent, run = scores(), [], suffix_tree.map_batches

    def counted(frame, *rest):
        if "doc" in frame.columns:
            sent.append(frame.count())
        return run(frame, *rest)

    monkeypatch.setattr(suffix_tree, "map_batches", counted)
    monkeypatch.setattr(suffix_tree, "IN_PLACE", 20)
    looked_up = scores()
    assert sum(sent) == 80 and max(sent) <= 40
    assert looked_up.keys() == in_place.keys()
    for i, values in looked_up.items():
        assert values == pytest.approx(in_place[i])


def test_filters_of_sequences_are_as_large_as_their_keys_need(spark):
    """Every machine keeps copies of them on its disk."""
    keys = np.random.default_rng(3).integers(-(2**63), 2**63, 1000)
    frame = spark.createDataFrame([(int(k), i % 3) for i, k in enumerate(keys)], "key long, n long")
    every, often = suffix_tree.slots(frame, 0, 2)
    assert len(every) == len(often) < 1 << 16
    assert suffix_tree.may_hold(every, keys.view(np.uint64)).all() and suffix_tree.may_hold(often, keys[2::3].view(np.uint64)).all()
    assert suffix_tree.may_hold(often, keys[::3].view(np.uint64)).sum() < 50
