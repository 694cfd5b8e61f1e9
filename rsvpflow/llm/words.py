"""Words and word shingles of whole texts, hashed in bulk inside a task.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``). Texts arrive as
Arrow string columns; words are found and hashed with numpy over the column's own buffer, so no
Python object is made per word. Null texts count as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; longer texts are taken whole.
SLICE_BYTES = 1 << 20
#: Words longer than this many bytes are hashed one by one.
LONG_WORD = 128

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2^64, and those of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))
        both = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers = both[0], both[1]
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x + _U((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for every span, the same wherever the span stands."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


@dataclass
class Words:
    """The words of consecutive texts: where each starts and ends in data, and its text's first."""

    data: np.ndarray  # the texts' bytes, with eight zero bytes behind them
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of the first word of each text, then the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, from its bytes taken eight at a time."""
        eight = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        out = mix((eight[self.starts] & _MASKS[np.minimum(lengths, 8)]) ^ (lengths.astype(np.uint64) << _U(56)))
        left = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD))
        at = 8
        while len(left):
            part = eight[self.starts[left] + at] & _MASKS[np.minimum(lengths[left] - at, 8)]
            out[left] = mix(out[left] * _U(_BASE) + part, at)
            at += 8
            left = left[lengths[left] > at]
        for i in np.flatnonzero(lengths > LONG_WORD):
            digest = hashlib.blake2b(self.data[self.starts[i] : self.ends[i]], digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
        return out


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive (first, last + 1) text numbers, each holding about size bytes or one text."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    total, first = np.concatenate([[0], np.cumsum(lengths)]), 0
    while first < len(lengths):
        last = max(first + 1, int(np.searchsorted(total, total[first] + size, "right")) - 1)
        yield first, last
        first = last


def find_words(texts: pa.Array, lower: bool) -> Words:
    """The words of every text; lower turns A-Z into a-z first and leaves other letters alone."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_binary()), b"")])
    _, offsets, buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + 8, np.uint8)
    if size:
        data[:size] = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]]
    if lower:
        data |= ((data - np.uint8(65)) < 26).view(np.uint8) << np.uint8(5)
    offsets = offsets - offsets[0]
    word = (data != 32) & ((data - np.uint8(9)) >= 5)
    word[size:] = False
    starts, ends = word.copy(), np.zeros(size + 8, bool)
    starts[1:] &= ~word[:-1]
    ends[1:] = word[:-1] & ~word[1:]
    bounds = offsets[1:-1]
    bounds = bounds[bounds > 0]
    starts[bounds] |= word[bounds]
    ends[bounds] |= word[bounds - 1]
    starts = np.flatnonzero(starts)
    return Words(data, starts, np.flatnonzero(ends), np.searchsorted(starts, offsets))


def shingle_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive words in order of position, and where each text's begin.

    A text with fewer than n words, but at least one, has its whole sequence as one shingle.
    """
    count = words.counts
    shingles = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(shingles)])
    begin = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], shingles)
    end = begin + np.repeat(np.minimum(count, n), shingles)
    return mix(span_sums(words.hashes(), begin, end), n), first


def distinct_shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted within it, and where each text's begin."""
    hashes, first = shingle_hashes(words, n)
    for a, b in zip(first[:-1], first[1:], strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes) + 1, bool)
    new[1:-1] = hashes[1:] != hashes[:-1]
    new[first] = True
    kept = np.concatenate([[0], np.cumsum(new[:-1])])
    return hashes[new[:-1]], kept[first]
