"""Remove passages that recur anywhere in a corpus, located by Aho-Corasick automata.

A window of `size` consecutive words recurs if the same word sequence starts at another place, in
the same document or another. Four steps find all of them without holding the corpus anywhere:

1. Of the word groups in each window, the one with the smallest hash is the window's anchor. Equal
   windows have equal anchors, so only windows whose anchor recurs can recur. Anchors are counted,
   and the recurring ones marked in a bitmap of fixed size. It may let others pass, never drops one.
2. Windows that pass are counted exactly. One document that holds a recurring window owns it.
3. The owner's text gives the recurring phrases, cut into pieces. Every piece is sent to the blocks
   of documents that hold one of its anchors.
4. Each block compiles an automaton of its pieces' tiles and streams through it the stretches of its
   documents whose anchors are marked. A hit is extended word by word; whatever agrees over a whole
   window or more is removed.

A block holds a bounded amount of text, so neither automata nor groups grow with the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import count, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.arrow import map_batches
from rsvpflow.llm.words import Words, find_words, mix, span_sums, text_slices
from rsvpflow.session import shared_dir

#: Bits of the map of recurring anchors (16 MB), whatever the corpus holds.
MAP_BITS = 1 << 27
CHUNK_BITS = 1 << 16
#: Bytes of text in a block of documents, on average.
BLOCK_BYTES = 4 << 20
#: Windows in a piece of a recurring phrase.
PIECE_WINDOWS = 96
ADDED = "n_words long, n_removed long"


def _slide(values: np.ndarray, width: int, smaller: np.ufunc) -> np.ndarray:
    """The minimum or maximum of every `width` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = smaller(values[:-done], values[done:])
        done *= 2
    return smaller(values[: -(width - done)], values[width - done :]) if width > done else values


class Windows:
    """All windows of some texts: the first word and the anchor of each; more on demand."""

    def __init__(self, words: Words, size: int):
        group = max(1, size * 4 // 7)
        self.size, self.width = size, size - group + 1
        self.words = words.hashes()
        self.at, self.anchors = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        self._groups = self._least = self.anchors
        if len(self.words) < size:
            return
        places = np.arange(len(self.words) - group + 1)
        self._groups = mix(span_sums(self.words, places, places + group), 1)
        self._least = _slide(self._groups, self.width, np.minimum)
        whole = np.repeat(words.first[1:], words.counts)[: len(self._least)] - places[: len(self._least)] >= size
        self.at = np.flatnonzero(whole)
        self.anchors = self._least[self.at]
        self._least[~whole] = 0

    def hashes(self, at: np.ndarray | None = None) -> np.ndarray:
        """Of the windows that start at these words, or of all."""
        at = self.at if at is None else at
        return mix(span_sums(self.words, at, at + self.size), 2)

    def anchor_places(self) -> np.ndarray:
        """The value at every place that is some window's anchor."""
        if not len(self.at):
            return self.anchors
        edge = np.zeros(self.width - 1, np.uint64)
        return self._groups[_slide(np.concatenate([edge, self._least, edge]), self.width, np.maximum) == self._groups]


def _marked(bits: Broadcast, anchors: np.ndarray) -> np.ndarray:
    slots = anchors & np.uint64(MAP_BITS - 1)
    return (bits.value[(slots >> np.uint64(3)).astype(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _stretches(words: Words, found: Windows, bits: Broadcast) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The parts of the texts whose windows may all recur: text, first word and word behind the last; then the windows' first words."""
    at = found.at[_marked(bits, found.anchors)]
    text = np.searchsorted(words.first, at, "right") - 1
    starts = np.ones(len(at) + 1, bool)
    starts[1:-1] = (np.diff(at) != 1) | (np.diff(text) != 0)
    return text[starts[:-1]], at[starts[:-1]], at[starts[1:]] + found.size, at


def _running(words: Words, first: int, last: int) -> list[bytes]:
    return words.data[words.starts[first] : words.ends[last - 1]].tobytes().split()


def _without(words: Words, gone: np.ndarray, first: int, last: int) -> bytes:
    """The words from first to last that are not gone, joined by single spaces."""
    edges = np.flatnonzero(np.diff(~gone[first:last], prepend=False, append=False)) + first
    return b" ".join([b" ".join(_running(words, a, b)) for a, b in edges.reshape(-1, 2)])


def _recurring_anchors(docs: DataFrame, size: int) -> Broadcast:
    """The bitmap of anchors that stand at more than one place."""

    def anchors(batch: pa.RecordBatch) -> dict:
        values, counts = np.unique_counts(Windows(find_words(batch["text"], lower=False), size).anchor_places())
        return {"anchor": pa.array(values.view(np.int64)), "n": pa.array(counts, pa.int64())}

    def pack(batch: pa.RecordBatch) -> dict:
        packed = []
        for offsets in batch["offsets"]:
            bits = np.zeros(CHUNK_BITS, np.uint8)
            bits[offsets.values.to_numpy(zero_copy_only=False)] = 1
            packed.append(np.packbits(bits, bitorder="little").tobytes())
        return {"chunk": batch["chunk"], "bits": pa.array(packed, pa.binary())}

    slot = F.col("anchor").bitwiseAND(F.lit(MAP_BITS - 1))
    chunks = (
        map_batches(docs.select("text"), anchors, "anchor long, n long", "text")
        .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
        .select(F.floor(slot / CHUNK_BITS).alias("chunk"), slot.bitwiseAND(F.lit(CHUNK_BITS - 1)).cast("int").alias("offset"))
        .groupBy("chunk").agg(F.collect_set("offset").alias("offsets"))
    )
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for row in map_batches(chunks, pack, "chunk long, bits binary").collect():
        bits[row.chunk * CHUNK_BITS // 8 :][: CHUNK_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(bits)


def _pieces(docs: DataFrame, bits: Broadcast, size: int) -> DataFrame:
    """Every recurring window once, in pieces of running text: piece, its text and its anchors."""

    def keys(batch: pa.RecordBatch, words: Words, doc: np.ndarray, begin: np.ndarray) -> np.ndarray:
        return mix(batch["key"].to_numpy().view(np.uint64)[doc] ^ mix((begin - words.first[doc]).astype(np.uint64))).view(np.int64)

    def stretches(batch: pa.RecordBatch) -> dict:
        words = find_words(batch["text"], lower=False)
        doc, begin, end, _ = _stretches(words, Windows(words, size), bits)
        texts = [words.data[a:b].tobytes() for a, b in zip(words.starts[begin], words.ends[end - 1], strict=True)]
        return {"key": pa.array(keys(batch, words, doc, begin)), "text": pa.array(texts, pa.binary())}

    def windows(batch: pa.RecordBatch) -> dict:
        """Of the stretches, straight from the documents: a second function behind the first would double the Python processes."""
        words = find_words(batch["text"], lower=False)
        found = Windows(words, size)
        doc, begin, end, at = _stretches(words, found, bits)
        return {"window": pa.array(found.hashes(at).view(np.int64)), "key": pa.array(np.repeat(keys(batch, words, doc, begin), end - begin - size + 1))}

    def cut(batch: pa.RecordBatch) -> dict:
        words = find_words(batch["text"], lower=False)
        found = Windows(words, size)
        hashes, bounds = found.hashes(), np.searchsorted(found.at, words.first)
        pieces, texts, anchors = [], [], []
        for k in range(batch.num_rows):
            here = np.arange(bounds[k], bounds[k + 1])
            first = np.zeros(len(here), bool)  # a window that its owner repeats is needed once
            first[np.unique(hashes[here], return_index=True)[1]] = True
            here = here[first & np.isin(hashes[here], batch["windows"][k].values.to_numpy().view(np.uint64))]
            for run in np.split(here, np.flatnonzero(np.diff(found.at[here]) != 1) + 1):
                for i in range(0, len(run), PIECE_WINDOWS):
                    part = run[i : i + PIECE_WINDOWS]
                    a, b = found.at[part[0]], found.at[part[-1]] + size
                    texts.append(b" ".join(words.data[words.starts[a] : words.ends[b - 1]].tobytes().split()))
                    anchors.append(np.unique(found.anchors[part]).view(np.int64))
                    pieces.append(hash((batch["key"][k].as_py(), int(a - words.first[k]))))
        return {"piece": pa.array(pieces, pa.int64()), "phrase": pa.array(texts, pa.binary()), "anchors": pa.array(anchors, pa.list_(pa.int64()))}

    docs = docs.select("key", "text")
    parts = map_batches(docs, stretches, "key long, text binary", "text")
    owned = (
        map_batches(docs, windows, "window long, key long", "text")
        .groupBy("window").agg(F.count("*").alias("n"), F.min("key").alias("key")).where("n > 1")
        .groupBy("key").agg(F.collect_list("window").alias("windows"))
    )
    owners = owned.join(parts.dropDuplicates(["key"]), "key")
    return map_batches(owners, cut, "piece long, phrase binary, anchors array<long>", "text")


class PhraseAutomaton:
    """Finds every place of a text that agrees with `size` or more words running of some phrase.

    The phrases' words are numbered from 1, and the automaton reads the bytes of the numbers.
    """

    def __init__(self, phrases: list[bytes], size: int):
        self.size, self.tile = size, (size + 1) // 2  # every window of a phrase holds one whole tile
        self.numbers: dict[bytes, int] = defaultdict(count(1).__next__)
        longest_first = sorted(set(phrases), key=len, reverse=True)
        self.phrases = [np.array([*map(self.numbers.__getitem__, phrase.split())], ">u4") for phrase in longest_first]
        self.wide = (len(self.numbers).bit_length() + 7) // 8
        self.spelled = [self._spell(phrase) for phrase in self.phrases]
        places = defaultdict(list)
        for k, phrase in enumerate(self.phrases):
            for at in range(0, len(phrase) - self.tile + 1, self.tile):
                places[self.spelled[k][at * self.wide : (at + self.tile) * self.wide]].append((k, at))
        self.tiles = ahocorasick.Automaton()
        for tile, where in places.items():
            self.tiles.add_word(tile, where)
        self.tiles.make_automaton()

    def _spell(self, numbers: np.ndarray) -> str:
        return numbers.view(np.uint8).reshape(-1, 4)[:, 4 - self.wide :].tobytes().decode("latin-1")

    def covered(self, words: list[bytes]) -> np.ndarray:
        """Which of the words lie in a window of the phrases."""
        covered, wide = bytearray(len(words)), self.wide
        if not self.phrases or len(words) < self.size:
            return np.frombuffer(covered, bool)
        own = np.array([*map(self.numbers.get, words, repeat(0))], ">u4")
        spelled = self._spell(own)
        seen: dict[tuple[int, int], int] = {}  # how far each phrase was compared at each offset
        for end, where in self.tiles.iter(spelled):
            p, between = divmod(end + 1, wide)
            if between:  # the bytes agree, but not from the start of a word
                continue
            p -= self.tile
            for k, q in where:
                if p < seen.get((k, p - q), 0):
                    continue
                other = self.phrases[k]
                back, on = min(p, q), min(len(own) - p, len(other) - q)
                a, b = p - back, p + on
                # A run of equal words tells more only if it reaches the next word on either side that isn't covered yet.
                after, before, phrase = covered.find(0, p, b), covered.rfind(0, a, p), self.spelled[k]
                if (after < 0 or spelled[p * wide : (after + 1) * wide] != phrase[q * wide : (q + after + 1 - p) * wide]) and (
                    before < 0 or spelled[before * wide : p * wide] != phrase[(q + before - p) * wide : q * wide]
                ):
                    continue
                if spelled[a * wide : b * wide] != phrase[(q - back) * wide : (q + on) * wide]:
                    differ = np.flatnonzero(own[a:b] != other[q - back : q + on])
                    cut = int(np.searchsorted(differ, back))
                    b = a + int(differ[cut]) if cut < len(differ) else b
                    a += int(differ[cut - 1]) + 1 if cut else 0
                seen[k, p - q] = b
                if b - a >= self.size:
                    covered[a:b] = b"\1" * (b - a)
        return np.frombuffer(covered, bool)


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", size: int = 35) -> DataFrame:
    """Documents without the words that lie in a recurring window of `size` words.

    Windows are judged on the input, with letters as they are. Returns the input's rows and columns
    with n_words and n_removed added (replacing columns of these names). A text that loses words
    has the others joined by single spaces; any other text stays as it is, null and empty included.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed")
    names, columns = docs.columns, [f"c{i}" for i in range(len(docs.columns))]
    text = columns[names.index(text_col)]
    docs = docs.toDF(*columns)
    docs = docs.withColumns({"text": F.col(text), "key": F.xxhash64(*[c for c, kind in docs.dtypes if "map<" not in kind])})
    bits = _recurring_anchors(docs, size)
    types = ", ".join(f"{c} {kind}" for c, kind in docs.select(columns).dtypes)

    def sort_out(batch: pa.RecordBatch) -> dict:
        """Number of words, and the anchors that may recur."""
        words = find_words(batch["text"], lower=False)
        found = Windows(words, size)
        marked = _marked(bits, found.anchors)
        kept = found.anchors[marked].view(np.int64)
        cuts = np.searchsorted(found.at[marked], words.first)
        anchors = [np.unique(kept[a:b]) if b > a else kept[:0] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return {c: batch[c] for c in [*columns, "key"]} | {"n_words": pa.array(words.counts, pa.int64()), "anchors": pa.array(anchors, pa.list_(pa.int64()))}

    sorted_out = map_batches(docs, sort_out, f"{types}, key long, n_words long, anchors array<long>", "text")
    clean = sorted_out.where("size(anchors) = 0").select(*columns, "n_words", F.lit(0).cast("long").alias("n_removed"))
    suspects = sorted_out.where("size(anchors) > 0")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.col("key"), F.lit(math.ceil(total / BLOCK_BYTES) or 1))

    pieces = _pieces(docs, bits, size).checkpoint()
    wanted = (
        suspects.select(block.alias("block"), F.explode("anchors").alias("anchor")).distinct()
        .join(pieces.select("piece", F.explode("anchors").alias("anchor")), "anchor")
        .select("block", "piece").distinct()
        .join(pieces.select("piece", "phrase"), "piece").select("block", "phrase")
    )

    def locate(left: pa.Table, right: pa.Table) -> pa.Table:
        automaton = PhraseAutomaton(right["phrase"].to_pylist(), size)
        texts, removed = [], []
        column = pa.concat_arrays(left[text].chunks) if left.num_rows else pa.array([], left[text].type)
        for first, last in text_slices(column):
            batch = column.slice(first, last - first)
            words = find_words(batch, lower=False)
            gone = np.zeros(len(words.starts), bool)
            for _, a, b in zip(*_stretches(words, Windows(words, size), bits)[:3], strict=True):
                gone[a:b] |= automaton.covered(_running(words, a, b))  # stretches may overlap
            for value, a, b in zip(batch, words.first[:-1], words.first[1:], strict=True):
                removed.append(int(gone[a:b].sum()))
                texts.append(_without(words, gone, a, b).decode() if removed[-1] else value.as_py())
        return pa.table({c: pa.array(texts, left[text].type) if c == text else left[c] for c in [*columns, "n_words"]} | {"n_removed": pa.array(removed, pa.int64())})

    found = (
        suspects.select(*columns, "n_words", block.alias("block")).groupBy("block")
        .cogroup(wanted.groupBy("block")).applyInArrow(locate, f"{types}, {ADDED}")
    )
    return clean.unionByName(found).toDF(*names, "n_words", "n_removed")
