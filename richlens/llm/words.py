"""Splitting and hashing whole texts as arrays.

The texts of an Arrow batch lie in one buffer of UTF-8 bytes.  Words are found
and hashed over that buffer with a few numpy passes, so no Python code runs per
word, and any text length works: memory follows the batch, and long texts are
hashed block by block.  Words of ``LONG_WORD`` bytes and more, rare in prose,
are hashed one by one, because a polynomial modulo 2^64 cannot tell apart all
long words of a regular build.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
LONG_WORD = 256
# Odd 64-bit constants: the base of the word polynomial and the multipliers of the splitmix64 finaliser.
BASE = 0x9E3779B97F4A7C15
MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(MIX[0])
    x ^= x >> np.uint64(27)
    x *= np.uint64(MIX[1])
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def byte_flags(members: bytes) -> np.ndarray:
    """A lookup table over byte values: True for ``members``."""
    out = np.zeros(256, bool)
    out[list(members)] = True
    return out


SPACES = byte_flags(b" \t\n\v\f\r")
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_VALUES_NO_CASE = _VALUES.copy()
_VALUES_NO_CASE[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_UP, _DOWN = _powers(BASE, BLOCK_BYTES), _powers(pow(BASE, -1, 1 << 64), BLOCK_BYTES)


def slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets of the rows in them) of runs
    of rows with up to ``most_bytes`` together, or one longer row; null is empty."""
    texts = pc.fill_null(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    _, places, content = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """First byte and byte after the last of every run of bytes without separators;
    a run never crosses from one text into the next."""
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:] = ~inside[:-1] | edge[1:-1]
    after[:-1] = ~inside[1:] | edge[1:-1]
    return np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each span's bytes; with ``fold_case`` A-Z count as a-z."""
    values, out, at = _VALUES_NO_CASE if fold_case else _VALUES, np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + BLOCK_BYTES, "right")))
        n = int(ends[to - 1] - first)
        up, down = (_UP, _DOWN) if n <= BLOCK_BYTES else (_powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[first : first + n]] * up[:n], out=sums[1:])
        begin, end = starts[at:to] - first, ends[at:to] - first
        out[at:to] = (sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64)
        at = to
    for k in np.flatnonzero(ends - starts >= LONG_WORD):
        word = data[starts[k] : ends[k]].tobytes()
        out[k] = int.from_bytes(blake2b(word.lower() if fold_case else word, digest_size=8).digest(), "little")
    return mixed(out)


def counts_per_text(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the ascending positions lie in each text."""
    return np.diff(np.searchsorted(starts, offsets))


def shingles(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` neighbouring words of each text, and how
    many each text has.  A shorter text has its whole word sequence as its only
    shingle; a text without words has none."""
    if not len(words):
        return words, np.zeros(len(counts), np.int64)
    ends = np.cumsum(counts)
    firsts, weights = ends - counts, _powers(BASE, width)
    total, room = np.zeros(len(words), np.uint64), np.repeat(ends, counts) - np.arange(len(words))
    for k in range(min(width, len(words))):
        total[: len(words) - k] += np.where(room[: len(words) - k] > k, words[k:], 0) * weights[k]
    keep = room >= width
    short = (counts > 0) & (counts < width)
    keep[firsts[short]] = True
    total[firsts[short]] += counts[short].astype(np.uint64)
    return mixed(total[keep]), np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))


def text_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text its distinct shingles of lower-cased (A-Z) words between white space, ascending."""
    for _, _, data, offsets in slices(texts):
        starts, ends = word_spans(data, offsets)
        found, counts = shingles(span_hashes(data, starts, ends, fold_case=True), counts_per_text(starts, offsets), width)
        for part in np.split(found, np.cumsum(counts)[:-1]):
            yield np.unique(part)
