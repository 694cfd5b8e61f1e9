"""Find short test items inside long documents by MinHash containment.

A test item is summarised by its smallest shingle hashes. An item of q shingles that is contained
to a share t misses at most (1 - t) q of them, so a document that holds it has one of its
floor((1 - t) q) + 1 smallest. Items are partitioned by size and each partition keeps as many
hashes as its largest item needs: no item is missed, whatever the document's length. Documents that
hold a kept hash are then compared with the item's full shingle set.

Items are taken in blocks of bounded size, each broadcast once; documents are never shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.arrow import map_batches
from rsvpflow.llm.words import distinct_shingles, find_words

#: Bytes of item text in one broadcast block.
BLOCK_BYTES = 8 << 20


class ItemIndex:
    """The kept hashes of some items, each with its item, and the items' full sets."""

    def __init__(self, texts: pa.Array, n: int, containment: float):
        hashes, first = distinct_shingles(find_words(texts, lower=True), n)
        self.sets = [hashes[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        keys, items = [], []
        for item, shingles in enumerate(self.sets):
            if len(shingles):
                largest = (1 << int(len(shingles)).bit_length()) - 1  # of the item's size partition
                keep = min(len(shingles), math.floor((1 - containment) * largest + 1e-9) + 1)
                keys.append(shingles[:keep])
                items.append(np.full(keep, item))
        self.keys = np.concatenate([np.zeros(0, np.uint64), *keys])
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.items = self.keys[order], np.concatenate([np.zeros(0, np.int64), *items])[order]

    def search(self, shingles: np.ndarray) -> list[tuple[int, int]]:
        """(item, number of shared shingles) of the items that share a kept hash."""
        at = np.searchsorted(shingles, self.keys)
        hit = at < len(shingles)
        hit[hit] = shingles[at[hit]] == self.keys[hit]
        return [(int(i), int(np.isin(self.sets[i], shingles, assume_unique=True).sum())) for i in np.unique(self.items[hit])]


def find_contained(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", n: int = 5, containment: float = 0.75) -> DataFrame:
    """Pairs of a document and a test item whose word n-shingles it holds to `containment` or more.

    Returns id, item, n_shared, n_item and containment. Letters A-Z count as a-z. An item of fewer
    than n words is one shingle and matches only a document of the same words. Null and empty texts
    match nothing. Rows that repeat an id or an item are searched one by one.
    """
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    types = dict(items.dtypes)
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def search(number: int) -> DataFrame:
        part = items.where(block == number).toArrow().combine_chunks()
        kind = part["item"].type
        shared = context.broadcast((part["item"].to_pylist(), ItemIndex(pa.concat_arrays(part["text"].chunks) if len(part) else pa.array([], pa.string()), n, containment)))

        def find(batch: pa.RecordBatch) -> dict | None:
            names, index = shared.value
            hashes, first = distinct_shingles(find_words(batch["text"], lower=True), n)
            found = [
                (k, item, count) for k in range(batch.num_rows) for item, count in index.search(hashes[first[k] : first[k + 1]])
                if count >= containment * len(index.sets[item]) - 1e-9
            ]
            if not found:
                return None
            rows, item, count = zip(*found, strict=True)
            total = np.array([len(index.sets[i]) for i in item])
            return {
                "id": batch["id"].take(pa.array(rows)), "item": pa.array([names[i] for i in item], kind),
                "n_shared": pa.array(count, pa.int64()), "n_item": pa.array(total, pa.int64()), "containment": pa.array(np.array(count) / total),
            }

        return map_batches(docs, find, f"id {dict(docs.dtypes)['id']}, item {types['item']}, n_shared long, n_item long, containment double", "text")

    found = reduce(DataFrame.unionAll, map(search, range(blocks)))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})
