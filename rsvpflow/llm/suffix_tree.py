"""A probabilistic suffix tree over words, and the log probability it gives to texts.

Contexts are the one, two, ... words before a word. A context is kept if the words after it diverge
enough from what its suffix, one word shorter, predicts. Distributions are discounted and completed
by the suffix's. Below the first level stands what the class of the word before says of a word's own
class, a class being made of a word's last two bytes; this also serves words that are rare or new.
A text is scored with the longest kept context at each word.

The smallest counts are the same for every size of corpus, so the tree grows with it. It is therefore
held in Spark tables. As each level changes a word's log probability by a term of the context and one
of the context with the word, a text's score is a sum over its sequences of words, and the tree one
table of (sequence, term). The most frequent sequences are looked up in place, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.arrow import map_batches
from rsvpflow.llm.components import free_shuffles
from rsvpflow.llm.stored import Steps
from rsvpflow.llm.words import find_words, mix
from rsvpflow.session import shared_dir

#: Occurrences that a context and a continuation need.
CONTEXT_COUNT, CONTINUATION_COUNT = 8, 2
CLASSES = 256
SUMS = "base", "gain", "known"  # what is summed for a text
#: Occurrences that a class's general share stands for after each class.
CLASS_PRIOR = 16
END = np.uint64(0x5851F42D4C957F00)  # the token behind the last word; it also stands before the first; of class 0
DISCOUNT = 0.75
#: Nats of divergence that a context must bring for each continuation it stores.
DIVERGENCE = 1.5
#: Contexts grow until longer ones can't gain this many nats for each training word. Each level reads the
#: corpus once, and long passages that go on in many ways would offer a little at any length.
LEVEL_GAIN = 0.02
#: Sequences looked up in place at most; it decides where a term is found, not whether.
IN_PLACE = 2_000_000
#: The most bits of a filter of sequences, as a power of two.
SLOT_BITS = 27
#: Words of training text for each part in which sequences are counted.
PART_WORDS = 1 << 19
#: Bytes of text whose sequences are counted before they are sent, and for each part in which rare ones are looked up.
GATHERED_BYTES, PART_BYTES = 4 << 20, 1 << 25
#: Texts are scored in so many shares, one after the other, as what is sent to look up rare sequences takes more room than the texts.
SHARES = 4
#: Terms packed into arrays at a time.
PACKED_ROWS = 1 << 20


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and ends, the lowest byte being the word's class; and where texts begin."""
    words = find_words(texts, lower=True)
    last = words.data[words.ends - 1].astype(np.uint64) * np.uint64(37)
    last += np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0).astype(np.uint64)
    hashes = (words.hashes() & ~np.uint64(CLASSES - 1)) | (last & np.uint64(CLASSES - 1))
    return np.insert(hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def joined_key(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Key of a sequence from those of the sequences without its last and without its first word."""
    return mix(context ^ mix(suffix, 77), 78)


def longer(keys: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For sequences of `length` words by their last word: the keys one word before, and where both lie in one text."""
    before = np.empty_like(keys)
    before[1:] = keys[:-1]
    before[:1] = END
    if length == 1:
        before[place == 0] = END
    return before, place >= length - 1


def slots(frame: DataFrame, *counts: int, each: int = 16, rows: int | None = None) -> list[np.ndarray]:
    """For each count a bit for each remainder of the keys: a bounded filter that every key of so many occurrences passes.

    It has `each` bits or more for a key, up to a limit, as it is copied to every machine.
    """
    bits = min(SLOT_BITS, max(16, (each * (frame.count() if rows is None else rows)).bit_length()))
    slot = F.col("key").bitwiseAND(F.lit((1 << bits) - 1))
    found = frame.select(F.shiftright(slot, 6).alias("at"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"), "n")
    found = found.groupBy("at").agg(*[F.expr(f"bit_or(if(n >= {n}, shiftleft(1L, bit), 0L))").alias(str(n)) for n in counts]).toArrow()
    filters = np.zeros((len(counts), 1 << (bits - 6)), np.uint64)
    for held, n in zip(filters, counts, strict=True):
        held[found["at"].to_numpy()] = found[str(n)].to_numpy().view(np.uint64)
    return [held.view(np.uint8) for held in filters]


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64(8 * len(bits) - 1)
    return (bits[(slot >> np.uint64(3)).view(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The arrays that a binary column holds, one behind the other."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def pieces(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column of the values between cuts, to be read by numbers()."""
    return pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())


def places(first: np.ndarray) -> np.ndarray:
    return np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))


def class_pairs(before: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return ((before & np.uint64(CLASSES - 1)) * np.uint64(CLASSES) + (keys & np.uint64(CLASSES - 1))).view(np.int64)


@dataclass
class SuffixTree:
    """terms has rows for each sequence with a term: key, n, base (log10 of a single word's share, else
    null) and gain (what contexts add). A sequence's term is the sum of its rows."""

    terms: DataFrame
    contexts: DataFrame  # key and n of the kept contexts; what continues them has a term, and so have single words
    steps: Steps  # the files behind the terms, to be removed after use
    total: int
    weight: float  # the total with the smoothing of single words
    leaning: np.ndarray  # by class pair: how much likelier the second class is after the first than anywhere
    longest: int  # words of the longest sequence


def _count_level(training: DataFrame, shorter: DataFrame, length: int, leaning: np.ndarray, parts: int, steps: Steps) -> DataFrame:
    """(context, suffix, n, key, leaning) of the sequences that continue a context of this length.

    A sequence occurs often enough only if its suffix does, so both are looked up before anything is shuffled.
    Most sequences that are left occur once. They are sent as arrays, one for each part, and not as rows.
    """
    shared = training.sparkSession.sparkContext.broadcast(slots(shorter, CONTEXT_COUNT, CONTINUATION_COUNT))
    half = np.uint64((64 - parts.bit_length()) // 2)

    def pairs(batch: pa.RecordBatch) -> dict:
        keys, first = tokens(batch["text"])
        place = places(first)
        for n in range(1, length):
            keys = joined_key(longer(keys, place, n)[0], keys)
        before, whole = longer(keys, place, length)
        at = np.flatnonzero(whole & may_hold(shared.value[0], before) & may_hold(shared.value[1], keys))
        context, suffix = before[at], keys[at]
        key = joined_key(context, suffix)
        part = key % np.uint64(parts)
        # By part, context and key, so that a context is sent once for all that follows it.
        order = np.argsort(part << (half + half) | context >> (np.uint64(64) - half) << half | key & ((np.uint64(1) << half) - np.uint64(1)))
        one = _starts(key[order])
        n, order = np.diff(one, append=len(order)).astype(np.uint32), order[one]
        context, suffix, part = context[order], suffix[order], part[order]
        filled = _starts(part)
        new = np.union1d(_starts(context), filled)
        follow = np.diff(new, append=len(order)).astype(np.uint32)
        cuts, runs = np.append(filled, len(order)), np.append(np.searchsorted(new, filled), len(new))
        return {"part": pa.array(part[filled].view(np.int64)), "contexts": pieces(context[new], runs), "follow": pieces(follow, runs), "suffixes": pieces(suffix, cuts), "n": pieces(n, cuts)}

    def add_up(part: pa.Table) -> pa.Table:
        context = np.repeat(numbers(part["contexts"], np.uint64), numbers(part["follow"], np.uint32))
        suffix, n = numbers(part["suffixes"], np.uint64), numbers(part["n"], np.uint32)
        keys = joined_key(context, suffix)
        order = np.argsort(keys)
        one = _starts(keys[order])
        n = np.add.reduceat(n[order], one, dtype=np.int64)
        often = n >= CONTINUATION_COUNT
        one = order[one[often]]
        context, suffix = context[one], suffix[one]
        lean = leaning[class_pairs(context, suffix)] if length == 1 else np.ones(len(context))
        return pa.table({"context": context.view(np.int64), "suffix": suffix.view(np.int64), "n": n[often], "key": keys[one].view(np.int64), "leaning": lean})

    sent = map_batches(training, pairs, "part long, contexts binary, follow binary, suffixes binary, n binary", "text", GATHERED_BYTES)
    counted = steps.stored(sent.groupBy("part").applyInArrow(add_up, "context long, suffix long, n long, key long, leaning double"))
    shared.destroy()
    free_shuffles(training.sparkSession)
    return counted


def _count_words(training: DataFrame) -> DataFrame:
    """(classes, key, n) of all words, and of all pairs of classes. Counts are sent as arrays, one for each part."""
    parts = _text_bytes(training) // PART_BYTES + 1

    def counted(batch: pa.RecordBatch) -> dict:
        keys, first = tokens(batch["text"])
        pairs = np.bincount(class_pairs(longer(keys, places(first), 1)[0], keys), minlength=CLASSES**2)
        words, n = np.unique_counts(keys)
        pair = np.flatnonzero(pairs)
        classes = np.repeat([0, 1], [len(words), len(pair)])
        keys, n = np.append(words, pair.view(np.uint64)), np.append(n, pairs[pair]).astype(np.uint32)
        part = 2 * (mix(keys, 79) % np.uint64(parts)).view(np.int64) + classes
        order = np.argsort(part)
        filled = _starts(part[order])
        cuts = np.append(filled, len(order))
        return {"part": pa.array(part[order[filled]]), "keys": pieces(keys[order], cuts), "n": pieces(n[order], cuts)}

    def add_up(part: pa.Table) -> pa.Table:
        keys, n = numbers(part["keys"], np.uint64), numbers(part["n"], np.uint32)
        order = np.argsort(keys)
        one = _starts(keys[order])
        classes = np.full(len(one), part["part"][0].as_py() % 2 == 1)
        return pa.table({"classes": classes, "key": keys[order[one]].view(np.int64), "n": np.add.reduceat(n[order], one, dtype=np.int64)})

    sent = map_batches(training, counted, "part long, keys binary, n binary", "text", GATHERED_BYTES)
    return sent.groupBy("part").applyInArrow(add_up, "classes boolean, key long, n long")


def _text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new)


def _leaning(pairs: DataFrame, kinds: list, weight: float) -> np.ndarray:
    share = np.full(CLASSES, 0.5 / CLASSES)
    for k in kinds:
        share[k.kind] += k.n + 0.5 * k.distinct
    share /= weight
    found = pairs.toArrow()
    counts = np.zeros(CLASSES**2)
    counts[found["key"].to_numpy()] = found["n"].to_numpy()
    counts = counts.reshape(CLASSES, CLASSES)
    return ((counts + CLASS_PRIOR * share) / (counts.sum(1, keepdims=True) + CLASS_PRIOR) / share).ravel()


def learn(training: DataFrame, depth: int | None = None) -> SuffixTree:
    """The tree learned from a column of texts, with contexts as long as they tell more (or of depth words)."""

    training, steps = training.select("text"), Steps(training.sparkSession)
    counts = steps.stored(_count_words(training))
    words = counts.where("NOT classes").select("key", "n")
    kinds = words.groupBy(F.col("key").bitwiseAND(F.lit(CLASSES - 1)).alias("kind")).agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()
    total, distinct = sum(k.n for k in kinds), sum(k.distinct for k in kinds)
    weight = total + 0.5 * (distinct + 1)
    leaning = _leaning(counts.where("classes"), kinds, weight)
    share = (F.col("n") + 0.5) / weight
    terms = words.select("key", "n", F.log10(share).alias("base"), F.lit(0.0).alias("gain"))
    followed = terms.select("key", "n").limit(0)
    shorter, length = words.select("key", "n", share.alias("p")), 0
    contexts = _contexts(shorter)
    while depth is None or length < depth:
        turn = Steps(training.sparkSession)
        level = turn.stored(
            _count_level(training, shorter, length + 1, leaning, total // PART_WORDS + 1, turn)
            .join(contexts.hint("shuffle_hash"), "context")
            .join(shorter.select(F.col("key").alias("suffix"), "p").hint("shuffle_hash"), "suffix")
            .select("context", "of", "key", "n", (F.col("p") * F.col("leaning")).alias("expected"))
        )
        free_shuffles(training.sparkSession)
        # Divergence of what follows each context from what its suffix predicts, the rest as one word.
        n, of = F.col("n"), F.col("of")
        sums = level.groupBy("context", "of").agg(
            F.sum(n * F.log(n / of / F.col("expected"))).alias("gain"), F.sum("n").alias("n"), F.count("*").alias("stored"), F.sum("expected").alias("expected")
        )
        rest, other = of - n, F.greatest(1 - F.col("expected"), F.lit(1e-9))
        gain = F.col("gain") + F.when(rest > 0, rest * F.log(rest / of / other)).otherwise(0.0)
        kept = steps.stored(sums.where(gain > DIVERGENCE * (F.col("stored") + 1)).select("context", "of", ((rest + DISCOUNT * F.col("stored")) / of).alias("left")))
        length += 1
        p = F.coalesce(F.col("left") * F.col("expected") + (n - DISCOUNT) / of, "expected")
        shorter = steps.stored(level.join(kept.select("context", "left").hint("shuffle_hash"), "context", "left").select("context", "of", "key", "n", p.alias("p"), (F.log10(p / F.col("expected")) - F.log10("left")).alias("gain")))
        turn.remove()
        # What the contexts leave open bounds what longer ones can gain.
        rest, other = F.col("of") - F.sum("n"), F.greatest(1 - F.sum("p"), F.lit(1e-9))
        left_open = F.sum(-n * F.log("p")) + F.when(rest > 0, -rest * F.log(other)).otherwise(0.0)
        open_contexts = shorter.groupBy("context", "of").agg(left_open.alias("open")).where(F.col("open") > 2 * DIVERGENCE)
        still_open = open_contexts.agg(F.sum("open")).first()[0] or 0
        contexts = _contexts(shorter)
        followed = followed.unionByName(kept.select(F.col("context").alias("key"), F.col("of").alias("n")))
        none = F.lit(None).cast("double").alias("base")
        terms = terms.unionByName(kept.select(F.col("context").alias("key"), F.col("of").alias("n"), none, F.log10("left").alias("gain")))
        terms = terms.unionByName(shorter.where("gain IS NOT NULL").select("key", "n", none, "gain"))
        if still_open <= LEVEL_GAIN * total:
            break
    free_shuffles(training.sparkSession)
    return SuffixTree(terms, followed, steps, total, weight, leaning, length + 1)


def _contexts(sequences: DataFrame) -> DataFrame:
    return sequences.where(F.col("n") >= CONTEXT_COUNT).select(F.col("key").alias("context"), F.col("n").alias("of"))


def _most_frequent(terms: DataFrame) -> tuple[int, int]:
    """The smallest power of two that at most IN_PLACE rows reach, and the number of all rows."""
    sizes = dict(terms.groupBy(F.floor(F.log2("n")).cast("int").alias("size")).count().collect())
    size, held = max(sizes, default=0) + 1, 0
    while size > 0 and held + sizes.get(size - 1, 0) <= IN_PLACE:
        size -= 1
        held += sizes.get(size, 0)
    return 1 << size, sum(sizes.values())


def _add_up(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The keys in order, and the sums of their values."""
    keys, of = np.unique(keys, return_inverse=True)
    return keys, *(np.bincount(of, v, len(keys)) for v in values)


class Lookup:
    """Values of keys in order. As keys are hashes, few lie between the place of a key's first bits and the key."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        bits = max(1, len(keys).bit_length())
        self._shift = np.uint64(64 - bits)
        self._begin = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << self._shift).astype(np.uint32)
        self._keys, self._values = np.append(keys, ~np.uint64(0)), [np.append(v, 0.0) for v in values]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Which keys are held, and the values of those that are."""
        where = self._begin[(keys >> self._shift).view(np.int64)]
        left = np.flatnonzero(self._keys[where] < keys)
        while len(left):
            where[left] += 1
            left = left[self._keys[where[left]] < keys[left]]
        here = self._keys[where] == keys
        return here, [v[where[here]] for v in self._values]


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", depth: int | None = None) -> DataFrame:
    """Log10 probabilities of whole texts under a suffix tree learned from the training texts.

    Tokens are words, A-Z as a-z, and one end for each text; null texts are empty. Returns one row
    for each document: id, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (words taken alone, by smoothed counts) and score (by the tree). Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    tree = learn(training.select(F.col(text_col).alias("text")), depth)
    (least, rows), longest = _most_frequent(tree.terms), tree.longest
    terms = tree.terms.select("n", "key", F.coalesce("base", F.lit(0.0)).alias("base"), "gain")  # single words have a base below 0
    frequent = terms.where(F.col("n") >= least).toArrow()
    frequent = Lookup(*_add_up(frequent["key"].to_numpy().view(np.uint64), frequent["base"].to_numpy(), frequent["gain"].to_numpy()))
    shared = docs.sparkSession.sparkContext.broadcast((frequent, *slots(tree.terms, 1, rows=rows), *slots(tree.contexts, 1, each=64), np.log10(tree.leaning)))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    free_shuffles(docs.sparkSession)
    parts = _text_bytes(docs) // PART_BYTES + 1
    kind = dict(docs.dtypes)["id"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The keys, bases and gains of each part as arrays, from many rows at a time."""
        held = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
            if held and (batch is None or sum(b.num_rows for b in held) >= PACKED_ROWS):
                terms, held = pa.Table.from_batches(held), []
                part = terms["part"].to_numpy()
                order = np.argsort(part, kind="stable")
                filled = _starts(part[order])
                cuts = np.append(filled, len(order))
                values = {name: pieces(terms[name].to_numpy()[order], cuts) for name in ("key", "base", "gain")}
                yield pa.RecordBatch.from_pydict({"part": pa.array(part[order[filled]]), **values})

    def score(batch: pa.RecordBatch) -> dict:
        """A row for each text with what is found in place, and one for each part with the sequences to look up there."""
        frequent, bits, contexts, leaning = shared.value
        keys, first = tokens(batch["text"])
        place, rows = places(first), batch.num_rows
        row = np.repeat(np.arange(rows, dtype=np.uint32), np.diff(first))
        sums, others = np.zeros((3, rows)), []
        sums[1] = np.add.reduceat(leaning[class_pairs(longer(keys, place, 1)[0], keys)], first[:-1])
        at = np.flatnonzero(may_hold(bits, keys))
        for length in range(1, longest + 1):
            here, found = frequent.find(keys[at])
            _sum_up(sums, row[at[here]], found)
            others.append((keys[at[~here]], row[at[~here]]))
            if length < longest:
                # A longer sequence has a term only if it is a kept context or continues one.
                before, whole = longer(keys, place, length)
                keys = joined_key(before, keys)
                at = np.flatnonzero(whole & (may_hold(contexts, keys) | (may_hold(contexts, before) & may_hold(bits, keys))))
        keys, row = (np.concatenate(x) for x in zip(*others, strict=True))
        part = (keys >> np.uint64(8)) % np.uint64(parts)
        # In the order of texts within a part, as equal numbers in a row take little room.
        order = np.argsort(part * np.uint64(rows) + row)
        keys, row, part = keys[order], row[order], part[order]
        filled = _starts(part)
        none, cuts = [None] * rows, list(zip(filled, np.append(filled, len(part))[1:], strict=True))
        doc, more = batch["doc"].to_numpy(), np.zeros(len(filled))
        return {
            "part": pa.array(np.append(doc % parts, part[filled].view(np.int64))),
            "doc": pa.array(np.append(doc, np.full(len(filled), doc[0]))),
            "id": pa.concat_arrays([batch["id"], pa.nulls(len(filled), batch["id"].type)]),
            "n_tokens": pa.array(np.append(np.diff(first), more.astype(np.int64))),
            **{name: pa.array(np.append(values, more)) for name, values in zip(SUMS, sums, strict=True)},
            "rows": pa.array(none + [row[a:b].tobytes() for a, b in cuts], pa.binary()),
            "keys": pa.array(none + [keys[a:b].tobytes() for a, b in cuts], pa.binary()),
        }

    def look_up(texts: pa.Table, terms: pa.Table) -> pa.Table:
        sent, texts = texts.filter(texts["keys"].is_valid()), texts.filter(texts["keys"].is_null())
        lengths = [len(keys) // 8 for keys in sent["keys"].to_pylist()]
        doc = np.repeat(sent["doc"].to_numpy(), lengths) + numbers(sent["rows"], np.uint32)
        known = Lookup(*_add_up(numbers(terms["key"], np.uint64), *(numbers(terms[name], np.float64) for name in ("base", "gain"))))
        here, found = known.find(numbers(sent["keys"], np.uint64))
        doc = doc[here]
        # Numbers of one text stand together within a batch.
        new = _starts(doc)
        doc, sums = doc[new], np.zeros((3, len(new)))
        _sum_up(sums, np.repeat(np.arange(len(new)), np.diff(new, append=len(here[here]))), found)
        texts = texts.select(["doc", "id", "n_tokens", *SUMS])
        more = pa.table({"doc": doc, "id": pa.nulls(len(doc), texts["id"].type), "n_tokens": np.zeros(len(doc), np.int64), **dict(zip(SUMS, sums, strict=True))})
        return pa.concat_tables([texts, more.cast(texts.schema)])

    # Terms are packed once, so that they can be sent again for each share of the texts.
    packed, steps = Steps(docs.sparkSession), tree.steps
    rare = terms.where(F.col("n") < least).select((F.shiftrightunsigned("key", 8) % parts).alias("part"), "key", "base", "gain")
    rare = packed.stored(rare.mapInArrow(pack, "part long, key binary, base binary, gain binary"))
    steps.remove()
    sums = ", ".join(f"{name} double" for name in SUMS)
    known = F.round("known").cast("long")
    base = F.col("base") + (F.col("n_tokens") - known) * float(np.log10(0.5 / tree.weight))

    def score_share(share: int) -> DataFrame:
        # Numbered in the order in which they are read, the texts of a batch have consecutive numbers.
        texts = docs.where(F.pmod(F.xxhash64("id", "text"), F.lit(SHARES)) == share).withColumn("doc", F.monotonically_increasing_id())
        sent = map_batches(texts, score, f"part long, doc long, id {kind}, n_tokens long, {sums}, rows binary, keys binary", "text")
        found = sent.groupBy("part").cogroup(rare.groupBy("part")).applyInArrow(look_up, f"doc long, id {kind}, n_tokens long, {sums}")
        found = found.groupBy("doc").agg(F.first("id", ignorenulls=True).alias("id"), F.sum("n_tokens").alias("n_tokens"), *[F.sum(name).alias(name) for name in SUMS])
        # Stored, as a checkpoint would hold on to the shuffle files behind it.
        return packed.stored(found.select(
            F.col("id").alias(id_col), "n_tokens", known.alias("n_known"),
            F.lit(tree.total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"),
        ))

    scores = []
    for share in range(SHARES):
        free_shuffles(docs.sparkSession)
        scores.append(score_share(share))
    shared.destroy()
    whole = reduce(DataFrame.unionByName, scores).checkpoint()
    packed.remove()
    free_shuffles(docs.sparkSession)
    return whole


def _sum_up(sums: np.ndarray, row: np.ndarray, found: list[np.ndarray]) -> None:
    """Add to each row's sums the base and gain of what was found for it, and how many single words that were."""
    base, gain = found
    for total, values in zip(sums, (base, gain, base < 0), strict=True):
        total += np.bincount(row, values, len(total))
