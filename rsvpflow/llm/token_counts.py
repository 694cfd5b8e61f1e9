"""Token counts of a byte-pair vocabulary, by merging only: no token ids are made.

Reads the `tokenizer.json` of a byte-level BPE with word ends that lower-cases its input. A word's
symbols stand in a linked list and its adjacent pairs in a heap; the pair of lowest rank is merged
until none is left. Its tokens are its symbols less the merges.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import Counter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.arrow import map_batches

#: Words whose counts a task remembers.
REMEMBERED = 500_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when no adjacent pair can be merged."""
    after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
    symbols, merges = list(symbols), 0
    heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j < 0 or symbols[j] != right:
            continue  # a neighbour was merged since
        symbols[i], symbols[j] = left + right, ""
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
        merges += 1
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b >= 0 and (rank := ranks.get((symbols[a], symbols[b]))) is not None:
                heapq.heappush(heap, (rank, a, symbols[a], symbols[b]))
    return len(symbols) - merges


class Counting:
    """Counts tokens with what a tokenizer.json says of merges, splitting and added tokens."""

    def __init__(self, settings: dict):
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(settings["model"]["merges"])}
        self.end = settings["model"]["end_of_word_suffix"] or ""
        self.letters = byte_letters()
        split = next(p["pattern"]["Regex"] for p in settings["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split).findall
        self.added = regex.compile("|".join(regex.escape(t["content"]) for t in settings["added_tokens"]) or r"(?!)")
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.end
        return merged_length(symbols, self.ranks)

    def text(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self.added.split(text)
        total, known = len(parts) - 1, self.known
        if len(known) > REMEMBERED:
            known.clear()
        for part in parts:
            # A capital sigma is lower-cased without regard to its place in the word.
            plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
            for word, n in Counter(self.pieces(plain.lower())).items():
                if (size := known.get(word)) is None:
                    size = known[word] = self.word(word)
                total += n * size
        return total


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text", limit: int = 2048) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit) to every row.

    vocabulary is the path of a tokenizer.json on the driver. The counts are those of the tokenizers
    library without added begin or end tokens; the vocabulary's special strings count one wherever a
    text holds them. Null and empty texts have no tokens. Input columns of the new names are replaced.
    """
    with open(vocabulary, encoding="utf-8") as file:
        settings = json.load(file)
    settings["model"].pop("vocab")
    shared = docs.sparkSession.sparkContext.broadcast(settings)
    counting: list[Counting] = []

    def count(batch: pa.RecordBatch) -> dict:
        if not counting:
            counting.append(Counting(shared.value))
        return {c: batch[c] for c in names} | {"n_tokens": pa.array(map(counting[0].text, batch["text"].to_pylist()), pa.int64())}

    kept = [c for c in docs.columns if c not in ("n_bytes", "n_tokens", "over_limit")]
    docs = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(kept)], F.col(text_col).alias("text"))
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    names = [c for c in docs.columns if c != "text"]
    types = ", ".join(f"{c} {kind}" for c, kind in docs.select(names).dtypes)
    return (
        map_batches(docs, count, f"{types}, n_tokens long", "text")
        .withColumn("over_limit", F.col("n_tokens") > limit).toDF(*kept, "n_bytes", "n_tokens", "over_limit")
    )
