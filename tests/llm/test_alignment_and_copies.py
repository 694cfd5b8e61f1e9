"""Exact copies and token alignment against plain Python on small, made-up rows, odd ones included."""

import hashlib
import os
import random
from collections import Counter

import pytest

from rsvpflow.llm import exact_copies, token_alignment
from rsvpflow.llm.exact_copies import find_exact_copies
from rsvpflow.llm.token_alignment import Aligner, align, align_tokens
from rsvpflow.llm.token_counts import byte_letters

DOCS = "doc_id long, text string, kept int, id string"


def small_letters(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("part_rows", [1000, 3])
@pytest.mark.parametrize("keep_largest", [True, False])
def test_exact_copies_equal_grouping_in_memory(spark, monkeypatch, part_rows, keep_largest):
    monkeypatch.setattr(exact_copies, "PART_ROWS", part_rows)
    texts = ["Same text", "same TEXT", "same text ", "ÄB", "äb", None, "", "x" * 3_000_000, "X" * 3_000_000] + ["again and again"] * 40
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    found = find_exact_copies(spark.createDataFrame(rows, DOCS), keep_largest=keep_largest).collect()
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(small_letters(text), []).append(i)
    best = max if keep_largest else min
    want = {i: (best(ids), len(ids), i == best(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == want
    assert found[0].id == "x" and len(found) == len(rows)


@pytest.mark.parametrize("part_rows", [1000, 1])
def test_exact_copies_keep_one_row_where_ids_are_null_or_repeated(spark, monkeypatch, part_rows):
    monkeypatch.setattr(exact_copies, "PART_ROWS", part_rows)
    rows = [(None, "a", 1, "x"), (None, "A", 1, "x"), (7, "b", 1, "x"), (7, "b", 1, "x"), (None, "b", 1, "x"), (3, "b", 1, "x")]
    found = find_exact_copies(spark.createDataFrame(rows, DOCS), keep_largest=True).collect()
    assert sorted((str(r.keep_id), r.group_size) for r in found if r.kept) == [("7", 4), ("None", 2)]
    assert find_exact_copies(spark.createDataFrame([], DOCS)).collect() == []


def test_alignment_equals_shared_ends():
    rng = random.Random(3)
    for _ in range(3000):
        size = rng.randrange(1, 40)
        left, right = (sorted({*rng.sample(range(1, size + 1), rng.randrange(size + 1)), size}) for _ in range(2))
        if rng.random() < 0.3:
            right = left
        groups, a, b = align(left, right)
        ends = [e for start, end, *_, single in groups for e in left[start if single else end - 1 : end]]
        assert ends == sorted({*left} & {*right})
        spans = [[(x, y) for x, y in zip([0, *e], e)] for e in (left, right)]
        assert list(zip(a, b)) == [(i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x[0] < y[1] and y[0] < x[1]]


@pytest.mark.parametrize("sent_pairs", [2_000_000, 5, 0])
def test_aligned_tokens_equal_a_count_in_memory(spark, sent_pairs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    # Made-up texts for this test.
    texts = [None, "", "Hello there, unbelievable tokenizations!", "a  b\tc\n\nd", "naïve café 漢字 😀", "x" * 3000, "the the the",
             "<|endoftext|> and </s>", "▁odd", " ", "the same"] * 2
    found = align_tokens(spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], DOCS), *files, sent_pairs=sent_pairs)
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = {c: x for x, c in enumerate(byte_letters())}
    links, groups = {}, {}
    for n, text in enumerate(texts):
        spans = []
        for tokens in (
            [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids],
            [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text or "") for p in [b.id_to_piece(i)]],
        ):
            at, row = 0, []
            for i, part in tokens:
                row.append((i, at, at + len(part)))
                at += len(part)
            spans.append((row, b"".join(p for _, p in tokens)))
        (x, bytes_a), (y, bytes_b) = spans
        if not text or not bytes_a == bytes_b == (" " + text).encode():
            links[n], groups[n] = [], (0, 0, 0, "")
            continue
        links[n] = [(i, j) for i, s, e in x for j, t, f in y if s < f and t < e]
        cuts = sorted({e for *_, e in x} & {e for *_, e in y})
        parts = [
            "|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (x, y))
            for low, high in zip([0, *cuts], cuts)
        ]
        groups[n] = len(x), len(y), len(parts), hashlib.sha256(";".join(parts).encode()).hexdigest()
    counts = Counter(pair for found_links in links.values() for pair in found_links)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    want = {
        n: (*groups[n][:3], len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs), groups[n][3])
        for n, pairs in links.items()
    }
    rows = found.collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows} == want
    assert rows[0].id == "x" and rows[0].kept == 5 and sum(r.n_a > 0 for r in rows) >= 12


def test_no_rows_align_to_no_rows(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert align_tokens(spark.createDataFrame([], DOCS), *files).collect() == []


def test_both_readers_of_byte_pairs_agree():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        aligner = Aligner(a.read(), b.read())
    rng = random.Random(4)
    letters = [" ", "\n", "'", "'ll", "e", "the", "1", *map(chr, range(0x500))]
    for _ in range(4000):
        text = " " + "".join(rng.choice(letters[:7] if rng.random() < 0.4 else letters) for _ in range(rng.randrange(1, 60)))
        assert aligner.read_a(text) == aligner.a.encode(text, add_special_tokens=False).ids, repr(text)


def test_texts_of_a_batch_are_aligned_together(monkeypatch):
    folder, calls = os.environ["TOKENIZER_DIR"], []
    monkeypatch.setattr(token_alignment, "align", lambda *ends: calls.append(1) or align(*ends))
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        aligner = Aligner(a.read(), b.read())
    texts = ["the same", "", "another text", "a  b\n"] * 25
    together = aligner.texts(texts)
    assert len(calls) == 1
    for column, values in together.items():
        assert [*values] == [x for text in texts for x in aligner.texts([text])[column]]
