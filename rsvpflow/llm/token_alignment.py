"""Alignment of two tokenizers' tokens over the same text, and how usual each aligned pair is.

Both tokenizers cut a text's bytes; where both cut, a group ends. The cuts of about a megabyte of texts
are marked in one array, from which groups and links are read for all of these texts at once.

A document's links are stored as counts of its pairs of ids. All documents' pairs are then counted, and
the counts brought back: those of frequent pairs to every task, those of rare ones by a join.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.llm.arrow import map_batches
from rsvpflow.llm.token_counts import byte_letters
from rsvpflow.session import new_run_dir

#: Pairs whose counts are sent to every task; each takes 17 bytes.
SENT_PAIRS = 2_000_000
#: How byte-level vocabularies cut a text before they merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts of only these letters are read by tiktoken, which is much faster. On newer ones, the Unicode
#: tables of the two libraries may differ.
PLAIN = re.compile("[\x00-\u04ff]*")
SIZES = ("n_a", "n_b", "n_groups", "n_links")
ADDED = (*SIZES, "n_best", "count_sum", "groups_sha256")


def align(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two lists of token ends that rise to the same last end.

    A row of the groups is (first token, token behind the last) on the left, the same on the right, and
    whether it has one token each. Links name the tokens, left and right, of every pair that shares bytes.
    """
    cuts = np.zeros((2, right[-1] + 1), bool)
    cuts[0, left] = cuts[1, right] = True
    ends = cuts[:, cuts.any(axis=0)]
    # Between two cuts, whosever they are, lie bytes of one token of each side, and no other cuts part the same two.
    links = np.cumsum(ends, axis=1) - ends
    behind = links[:, ends.all(axis=0)] + 1
    first = np.zeros_like(behind)
    first[:, 1:] = behind[:, :-1]
    return np.stack([first[0], behind[0], first[1], behind[1], (behind - first == 1).all(axis=0)], axis=1), *links


class Aligner:
    """Both tokenizers, made in a task from the contents of their files."""

    def __init__(self, byte_pairs: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(byte_pairs), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        letters = {c: b for b, c in enumerate(byte_letters())}
        special = {t["id"]: t["content"].encode() for t in json.loads(byte_pairs)["added_tokens"]}
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = [special.get(i) or bytes(letters[c] for c in name) for i, name in enumerate(names)]
        ranks = {part: i for i, part in enumerate(self.bytes_a) if i not in special}
        self.plain = Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes_b = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b.get_piece_size())
        ]
        self.size_a, self.size_b = (np.array([*map(len, parts)], np.int64) for parts in (self.bytes_a, self.bytes_b))
        # Each id as written before a comma, a bar and a semicolon, in eight bytes.
        ids = range(max(len(self.bytes_a), len(self.bytes_b)))
        self.written = np.array([[f"{i}{mark}".encode() for i in ids] for mark in ",|;"], "S8").view(np.uint64)

    def texts(self, texts: list[str]) -> dict:
        """Columns with each text's sizes, the hash of its groups, and its pairs of ids with their counts."""
        size = len(texts)
        read = [(n, self.read_a(" " + t), b) for n, (t, b) in enumerate(zip(texts, self.b.encode(texts, num_threads=1), strict=True)) if t]
        read = [(n, a, b) for n, a, b in read if self.spell(self.bytes_a, a) == (" " + texts[n]).encode() == self.spell(self.bytes_b, b)]
        sizes, digests = np.zeros((len(SIZES), size), np.int64), [""] * size
        pairs = np.zeros((3, 0), np.int64)
        if read:
            doc = np.array([n for n, *_ in read])
            a, b = (np.fromiter(chain.from_iterable(r[side] for r in read), np.int64) for side in (1, 2))
            first_a, first_b = (np.cumsum([0, *(len(r[side]) for r in read)]) for side in (1, 2))
            groups, left, right = align(np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]))
            of_link = np.repeat(np.arange(len(read)), np.diff(first_a))[left]
            sizes[:, doc] = np.diff(first_a), np.diff(first_b), np.diff(np.searchsorted(groups[:, 0], first_a)), np.bincount(of_link)
            written = self.write(a, b, groups)
            for n, start, end in zip(doc, first_a[:-1] + first_b[:-1], first_a[1:] + first_b[1:], strict=True):
                digests[n] = hashlib.sha256(written[start:end].tobytes().translate(None, b"\0")[:-1]).hexdigest()
            codes, times = np.unique((doc[of_link] * len(self.size_a) + a[left]) * len(self.size_b) + b[right], return_counts=True)
            codes, ids_b = np.divmod(codes, len(self.size_b))
            pairs = np.stack([*np.divmod(codes, len(self.size_a)), ids_b, times])
            offsets = np.searchsorted(pairs[0], np.arange(size + 1))
            pairs = pairs[1:]
        else:
            offsets = np.zeros(size + 1, np.int64)
        lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x, pa.int32())) for x in pairs]
        return dict(zip(SIZES, sizes, strict=True)) | {"groups_sha256": digests} | dict(zip(("ids_a", "ids_b", "times"), lists, strict=True))

    @staticmethod
    def spell(parts: list[bytes], ids: list[int]) -> bytes:
        return b"".join(map(parts.__getitem__, ids))

    def write(self, a: np.ndarray, b: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The ids of each group, left ones first, with the mark behind each; unused bytes are zero."""
        first_a, behind_a, first_b, behind_b, _ = groups.T
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[behind_a - 1], mark_b[behind_b - 1] = 1, 2
        written = np.empty(len(a) + len(b), np.uint64)
        written[np.arange(len(a)) + np.repeat(first_b, behind_a - first_a)] = self.written[mark_a, a]
        written[np.arange(len(b)) + np.repeat(behind_a, behind_b - first_b)] = self.written[mark_b, b]
        return written

    def read_a(self, text: str) -> list[int]:
        if PLAIN.fullmatch(text):
            return self.plain.encode_ordinary(text)
        return self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids


def pair_codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of all documents of a batch as one number each, their counts, and where each document's begin."""
    flat = [np.asarray(batch[c].flatten()).astype(np.int64) for c in ("ids_a", "ids_b", "times")]
    first = np.concatenate([[0], np.cumsum(np.asarray(batch["ids_a"].value_lengths(), np.int64))])
    return (flat[0] << 32) | flat[1], flat[2], first


def count_pairs(batch: pa.RecordBatch) -> dict:
    """Each pair of a batch once, with its links."""
    codes, times, _ = pair_codes(batch)
    codes, at = np.unique(codes, return_inverse=True)
    return {"pair": codes, "links": np.bincount(at, times, len(codes)).astype(np.int64)}


def align_tokens(docs: DataFrame, byte_pairs: str, pieces: str, text_col: str = "text", sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Every row without its text, with the alignment of tokenizer A's and B's tokens of that text.

    byte_pairs is the path of a byte-level tokenizer.json (A), pieces that of a sentencepiece model (B), both
    on the driver. A reads the text with a space in front, as B does by itself. Special strings are plain text.
    Adds n_a, n_b, n_groups, n_links (pairs of tokens that share bytes), n_best (links whose pair of ids is the
    most frequent in the corpus for its B id), count_sum (how often the links' pairs are linked in the corpus)
    and groups_sha256 (of the groups written as "a1,a2|b1;a3|b2"), in place of columns of these names.

    Null and empty texts, and those that a tokenizer changes so that its tokens don't spell the text, have no
    tokens: zeros and ''. Repeated rows all count. An empty table gives no rows.
    """
    with open(byte_pairs, encoding="utf-8") as a, open(pieces, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    aligner: list[Aligner] = []

    def write_pairs(batch: pa.RecordBatch) -> dict:
        if not aligner:
            aligner.append(Aligner(*files.value))
        return {c: batch[c] for c in names} | aligner[0].texts([t or "" for t in batch["text"].to_pylist()])

    spark, kept = docs.sparkSession, [c for c in docs.columns if c != text_col and c not in ADDED]
    docs = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)], F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    names = [c for c in docs.columns if c != "text"]
    types = [f"{c} {kind}" for c, kind in docs.select(names).dtypes] + [f"{c} long" for c in SIZES]
    lists = "groups_sha256 string, ids_a array<int>, ids_b array<int>, times array<int>"
    stored, path = new_run_dir(spark, "aligned"), new_run_dir(spark, "pairs")
    map_batches(docs, write_pairs, ", ".join([*types, lists]), "text").write.parquet(stored)
    aligned = spark.read.parquet(stored)

    counts = map_batches(aligned.select("ids_a", "ids_b", "times"), count_pairs, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("count"))
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    counts.withColumn("best", F.col("count") == F.max("count").over(same_b)).write.parquet(path)
    counts = spark.read.parquet(path)
    least = least_count(counts, sent_pairs)
    sent = counts.where(F.col("count") >= least).sort("pair").toArrow()
    known = spark.sparkContext.broadcast([np.asarray(sent[c]) for c in ("pair", "count", "best")])

    def find(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(known.value[0], codes), max(len(known.value[0]) - 1, 0))
        return at, known.value[0][at] == codes if len(known.value[0]) else np.zeros(len(codes), bool)

    def add_up(batch: pa.RecordBatch) -> dict:
        codes, times, first = pair_codes(batch)
        at, found = find(codes)
        out = {c: batch[c] for c in batch.schema.names if c not in ("ids_a", "ids_b", "times")}
        for name, values in (("n_best", known.value[2]), ("count_sum", known.value[1])):
            sums = np.zeros(len(codes) + 1, np.int64)
            np.cumsum(np.where(found, values[at], 0) * times if len(values) else 0 * times, out=sums[1:])
            out[name] = sums[first[1:]] - sums[first[:-1]]
        return out

    def list_rare(batch: pa.RecordBatch) -> dict:
        codes, times, first = pair_codes(batch)
        rare = ~find(codes)[1]
        return {"row": np.repeat(np.asarray(batch["row"]), np.diff(first))[rare], "pair": codes[rare], "times": times[rare]}

    result = map_batches(aligned, add_up, ", ".join([*types, "groups_sha256 string, n_best long, count_sum long"]))
    if least > 1:
        rare = map_batches(aligned.select("row", "ids_a", "ids_b", "times"), list_rare, "row long, pair long, times long")
        rare = rare.join(counts.where(F.col("count") < least), "pair").groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("count") * F.col("times")).alias("more")
        )
        result = result.join(rare, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0)),
        })
    return result.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)], *ADDED)


def least_count(counts: DataFrame, most: int) -> int:
    """The lowest power of two that at most so many pairs' counts reach."""
    sizes = counts.groupBy(F.length(F.bin("count")).alias("bits")).count().collect()
    total, least = 0, 1 << 63 - 1
    for bits, n in sorted(sizes, reverse=True):
        if (total := total + n) > most:
            return least
        least = 1 << bits - 1
    return 1
