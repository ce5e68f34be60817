"""Phrases of two to five words that belong together, mined from all texts of a language.

A phrase can only be frequent if the phrases one word shorter inside it are.  A
sample of places in the texts proposes frequent phrases; then one pass over all texts counts
exactly what is proposed and its border: every phrase whose two shorter phrases
are both proposed.  If a phrase of the border proves frequent, the proposals grow
by it and a further pass counts the border that this opens, until nothing is added
(Toivonen's method).  The sample only decides how many passes it takes.

Most phrases are rare, so first all of them are counted together in buckets by their
hash.  Tasks send the buckets they met as sorted lists of gaps, about a byte for each phrase,
so what moves follows the texts and not the number of tasks.  Only phrases of buckets that
reach the limit can be frequent, and only these are ever counted one by one.

The proposals travel as a bitmap of fixed size in which each phrase turns on one
bit.  A bit shared by chance makes a pass count more than it must, never less.
Phrases are counted under 64-bit hashes, which combine in every task before the
shuffle; texts are read once more for the words of the frequent ones.  Every phrase
has a ticket for each text that holds it, and only the text with its smallest ticket gives
its words, so a phrase is not written out by every task that meets it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from richlens.llm.words import BASE, byte_flags, mixed, slices, span_hashes, word_spans
from richlens.sources.sinks import stored

MOST_WORDS = 5
# A larger sample costs less than a further pass over all texts, which a single missed phrase takes:
# one that occurs 100 times is missed with a chance of 5 in a billion, so one pass does for large texts too.
SAMPLE_PARTS = 5
# A phrase is proposed from this part of the occurrences that the sample should hold.
LOWERED = 0.1
FILTER_BITS = 1 << 26
SLICE_BYTES = 1 << 22
_BREAKS = byte_flags(b".,;:!?\n\v\f\r")
_SPACES = _BREAKS | byte_flags(b" \t")
# Buckets of rare phrases should stay well under the limit: so many per byte of text, times the limit.
BUCKETS_PER_BYTE = 2
# Buckets are numbered by so many leading bits of the hash; the driver gets at most 2^28 bits about them.
LEAST_BUCKET_BITS, MOST_BUCKET_BITS, MOST_FULL_BITS = 16, 32, 28
PART_BITS = 8
SORTED_AT_ONCE = 1 << 23
# Leading bits of smallest tickets are alike, so a ticket is looked up twice by bits further down.
TICKET_SHIFTS = (20, 36)
BITS_PER_TICKET = 32
UNKNOWN = "und"


class Proposals:
    """A set of phrase hashes as a bitmap; members are always in, others rarely."""

    def __init__(self, keys: DataFrame | None = None, size: int = FILTER_BITS):
        self.bits = np.zeros(size // 64, np.uint64)
        if keys is not None:
            bit = F.shiftrightunsigned("key", 65 - size.bit_length())
            row = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int")))
            found = keys.groupBy(F.floor(bit / 64).alias("place")).agg(row.alias("bits")).toArrow()
            self.bits[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def __or__(self, other: Proposals) -> Proposals:
        out = Proposals()
        out.bits = self.bits | other.bits
        return out

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Proposals) and bool((self.bits == other.bits).all())

    def hold(self, keys: np.ndarray) -> np.ndarray:
        bit = keys >> np.uint64(65 - (64 * len(self.bits)).bit_length())
        return (self.bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


class Words:
    """The words of a slice of texts: their bytes, places, rows, hashes, languages and pieces."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray):
        self.data = data
        self.starts, self.ends = word_spans(data, offsets, _SPACES)
        self.rows = np.searchsorted(offsets, self.starts, "right") - 1
        self.hashes, self.langs = span_hashes(data, self.starts, self.ends, fold_case=True), langs[self.rows]
        self.pieces = np.cumsum(_BREAKS[data], dtype=np.int64)[self.starts] + self.rows if len(self.starts) else self.starts

    def keys(self, size: int, at: np.ndarray) -> np.ndarray:
        """Hashes of the phrases of ``size`` words from the places ``at`` on, by language."""
        total = np.zeros(len(at), np.uint64)
        for k in range(size):
            total += self.hashes[at + k] * np.uint64(pow(BASE, k, 1 << 64))
        return mixed(total ^ mixed(self.langs[at] + np.uint64(size)))

    def tickets(self, keys: np.ndarray, at: np.ndarray) -> np.ndarray:
        """A hash of each phrase together with all words of the text in which it stands."""
        total = np.append(np.uint64(0), np.cumsum(self.hashes))
        bounds = np.searchsorted(self.rows, np.arange(self.rows[-1] + 2 if len(self.rows) else 1))
        return mixed(keys ^ mixed(np.diff(total[bounds]))[self.rows[at]])

    def whole(self, size: int, at: np.ndarray) -> np.ndarray:
        """Those of the places from which ``size`` words stand in one piece."""
        at = at[at + size <= len(self.starts)]
        return at[self.pieces[at] == self.pieces[at + size - 1]]

    def with_border(self, proposed: Proposals) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(size, places, hashes, which are proposed) of the phrases whose shorter phrases are all proposed."""
        at = np.arange(len(self.starts))
        for size in range(1, MOST_WORDS + 1):
            keys = self.keys(size, at)
            inside = proposed.hold(keys)
            yield size, at, keys, inside
            held = np.zeros(len(self.starts) + 1, bool)
            held[at[inside]] = True
            at = self.whole(size + 1, np.flatnonzero(held[:-1] & held[1:]))


def _slices(langs: pa.Array, texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """The first row of each slice and its words."""
    names = langs.dictionary_encode()
    marks = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in names.dictionary.to_pylist()], np.uint64)
    own = marks[names.indices.to_numpy()]
    for first, stop, data, offsets in slices(texts, SLICE_BYTES):
        yield first, Words(data, offsets, own[first:stop])


def _added(texts: DataFrame, found: Callable[[Words], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """(key, n, ticket): how often ``found`` gives each phrase hash, with its place, over all texts, and a smallest ticket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in _slices(batch.column(0), batch.column(1)):
                keys, at = (np.concatenate(x) for x in zip(*found(words)))
                order = np.argsort(keys)
                keys = keys[order]
                firsts = np.flatnonzero(np.append(np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]))
                n, names = np.diff(np.append(firsts, len(keys))), keys[firsts]
                tickets = words.tickets(names, at[order[firsts]])
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (names, n, tickets)], ["key", "n", "ticket"])

    return texts.mapInArrow(count, "key bigint, n bigint, ticket bigint").groupBy("key").agg(F.sum("n").alias("n"), F.min("ticket").alias("ticket"))


def _packed(places: np.ndarray) -> bytes:
    """Ascending numbers as compressed gaps, with the lowest bytes of all gaps first."""
    gaps = np.diff(places, prepend=places.dtype.type(0)).astype("<u4")
    return pa.compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(content: pa.Buffer, n: int) -> np.ndarray:
    gaps = np.frombuffer(pa.decompress(content, 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.cumsum(np.ascontiguousarray(gaps.T).view("<u4").ravel(), dtype=np.int64)


def _bucket_lists(texts: DataFrame, least: int, bits: int) -> DataFrame:
    """(part, n, places): the buckets of all phrases, by their leading bits; a list repeats a bucket ``least`` times at most."""
    inner = bits - PART_BITS

    def lists(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        all_found = np.sort(np.concatenate(found))
        kept = all_found[np.append(np.ones(min(least, len(all_found)), bool), all_found[least:] != all_found[:-least])]
        bounds = np.append(np.searchsorted(kept, np.arange(1 << PART_BITS, dtype=np.uint32) << np.uint32(inner)), len(kept))
        rows = [(part, b - a, _packed(kept[a:b] & np.uint32((1 << inner) - 1))) for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary()))], ["part", "n", "places"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = [np.zeros(0, np.uint32)]
        for batch in batches:
            for _, words in _slices(batch.column(0), batch.column(1)):
                for size in range(1, MOST_WORDS + 1):
                    keys = words.keys(size, words.whole(size, np.arange(len(words.starts))))
                    found.append((keys >> np.uint64(64 - bits)).astype(np.uint32))
                if sum(map(len, found)) >= SORTED_AT_ONCE:
                    yield from lists(found)
                    found = [np.zeros(0, np.uint32)]
        yield from lists(found)

    return texts.mapInArrow(read, "part int, n int, places binary")


def _full_buckets(texts: DataFrame, least: int) -> Proposals:
    """All phrases whose hashes share a bucket with ``least`` or more occurrences, so every frequent one."""
    least, size = max(1, least), texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_BUCKET_BITS, max(LEAST_BUCKET_BITS, (BUCKETS_PER_BYTE * size // least).bit_length()))
    shown = min(bits, MOST_FULL_BITS)

    def full(lists: pa.Table) -> pa.Table:
        total = np.zeros(1 << (bits - PART_BITS), np.int64)
        for places, n in zip(lists["places"], lists["n"].to_pylist()):
            np.add.at(total, _unpacked(places.as_buffer(), n), 1)
        flags = (total >= least).reshape(-1, 1 << (bits - shown)).any(axis=1)
        return pa.table({"part": lists["part"][:1], "bits": pa.array([np.packbits(flags, bitorder="little").tobytes()], pa.binary())})

    out = Proposals(size=1 << shown)
    found = _bucket_lists(texts, least, bits).groupBy("part").applyInArrow(full, "part int, bits binary").toArrow()
    rows = out.bits.reshape(1 << PART_BITS, -1)
    for part, own in zip(found["part"].to_pylist(), found["bits"]):
        rows[part] = np.frombuffer(own.as_buffer(), "<u8")
    return out


def _sampled(texts: DataFrame, likely: Broadcast) -> DataFrame:
    """Counts of the ``likely`` phrases from a part of the places on, drawn in every text: a phrase may stand in few texts.

    The phrase of no words is among them, or else it would count as newly found and take a further pass.
    """

    def found(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        drawn = np.flatnonzero(mixed(np.arange(1, len(words.starts) + 1, dtype=np.uint64)) % np.uint64(SAMPLE_PARTS) == 0)
        yield words.keys(0, drawn), drawn
        for size in range(1, MOST_WORDS + 1):
            at = words.whole(size, drawn)
            keys = words.keys(size, at)
            held = likely.value.hold(keys)
            yield keys[held], at[held]

    return _added(texts, found)


def _counted(texts: DataFrame, likely: Broadcast, proposed: Proposals, before: Proposals | None = None) -> DataFrame:
    """Counts of the ``likely`` phrases among what is ``proposed`` and its border, without what
    ``before`` had counted already.  The phrase of no words counts a language's words."""
    now, past = texts.sparkSession.sparkContext.broadcast(proposed), texts.sparkSession.sparkContext.broadcast(before)

    def found(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if past.value is None:
            every = np.arange(len(words.starts))
            yield words.keys(0, every), every
            counted = ((at, keys) for _, at, keys, _ in words.with_border(now.value))
        else:
            both = zip(words.with_border(now.value), words.with_border(past.value))
            new = ((at, keys, ~np.isin(at, known, assume_unique=True)) for (_, at, keys, _), (_, known, _, _) in both)
            counted = ((at[own], keys[own]) for at, keys, own in new)
        for at, keys in counted:
            held = likely.value.hold(keys)
            yield keys[held], at[held]

    return _added(texts, found)


def _texts_of(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """(key, lang, size, phrase) of all phrases in ``hashes``, read where their smallest tickets are.

    Few phrases come more than once: from copies of a text, or by bits shared by chance.
    """
    tickets = hashes.select(F.explode(F.array(*(F.shiftleft("ticket", k) for k in TICKET_SHIFTS))).alias("key"))
    size = 1 << min(MOST_FULL_BITS, max(LEAST_BUCKET_BITS, (BITS_PER_TICKET * hashes.count()).bit_length()))
    shared = texts.sparkSession.sparkContext.broadcast((Proposals(hashes), Proposals(tickets, size)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, drawn = shared.value
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for first, words in _slices(batch.column(0), batch.column(1)):
                out: list[tuple] = []
                every = np.arange(len(words.starts))
                for size, at, keys, inside in [(0, every, words.keys(0, every), slice(None)), *words.with_border(wanted)]:
                    at, keys = at[inside], keys[inside]
                    tickets = words.tickets(keys, at)
                    here = np.logical_and.reduce([drawn.hold(tickets << np.uint64(k)) for k in TICKET_SHIFTS])
                    names, firsts = np.unique(keys[here], return_index=True)
                    new = ~np.isin(names, seen)
                    seen = np.union1d(seen, names[new])
                    for name, i in zip(names[new].view(np.int64).tolist(), at[here][firsts[new]].tolist()):
                        phrase = b" ".join(words.data[words.starts[j] : words.ends[j]].tobytes() for j in range(i, i + size))
                        out.append((name, batch.column(0)[first + int(words.rows[i])].as_py(), size, phrase.lower().decode()))
                columns = zip(*out) if out else ([],) * 4
                kinds = (pa.int64(), pa.string(), pa.int32(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["key", "lang", "size", "phrase"])

    return texts.mapInArrow(read, "key bigint, lang string, size int, phrase string")


def frequent_phrases(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, size, phrase, f): how often each phrase of up to ``MOST_WORDS`` words occurs in
    its language, if at least ``least`` times.  The row of size 0 counts the language's words."""
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).cast("string").alias("text"))
    frequent = lambda counts: stored(counts.where(F.col("n") >= least), "frequent_hashes")
    likely = texts.sparkSession.sparkContext.broadcast(_full_buckets(texts, least))
    known = Proposals(_sampled(texts, likely).where(F.col("n") >= max(1, int(LOWERED * least / SAMPLE_PARTS))))
    passes = [frequent(_counted(texts, likely, known))]
    while (grown := known | Proposals(passes[-1])) != known:
        passes.append(frequent(_counted(texts, likely, grown, known)))
        known = grown
    hashes = reduce(DataFrame.unionByName, passes)
    named = _texts_of(texts, hashes).distinct()
    return stored(hashes.join(named, "key").select("lang", "size", "phrase", F.col("n").alias("f")), "frequent_phrases")


def _part(words: Column, first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(docs: DataFrame, least: int = 100, most: int | None = None, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of phrases of 2 to 5 words that occur ``a`` >= ``least`` times.

    Texts are cut at ``. , ; : ! ?`` and line ends, words at spaces and tabs, with
    A-Z in lower case; phrases lie within one piece.  A phrase cut in two scores
    floor(1000 * a * n / (l * r)), ``l`` and ``r`` being the counts of its parts and
    ``n`` all words of the language; its weakest cut counts, of equal ones the first.
    A phrase that only occurs inside one longer frequent phrase is left out.  Each
    language is ranked by score, then ``a``, then phrase, and keeps ``most`` of its
    phrases if that is given.  A null language is ``und``; null, empty and blank
    texts hold no phrases.
    """
    counts = frequent_phrases(docs, least, text_col, lang_col)
    words = F.split("phrase", " ")
    inner = F.array(_part(words, 1, F.col("size") - 1), _part(words, 2, F.col("size") - 1))
    covered = counts.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "f").distinct()
    whole = counts.where("size > 1").join(covered, ["lang", "phrase", "f"], "left_anti")
    cuts = whole.select("lang", "phrase", F.col("f").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    part = lambda name, text, count: counts.where("size > 0").select("lang", F.col("phrase").alias(text), F.col("f").alias(count))
    parted = cuts.withColumn("left", _part(words, 1, F.col("cut"))).withColumn("right", _part(words, F.col("cut") + 1, F.col("size") - F.col("cut"))) \
        .join(part(counts, "left", "l"), ["lang", "left"]).join(part(counts, "right", "r"), ["lang", "right"]) \
        .join(F.broadcast(counts.where("size = 0").select("lang", F.col("f").alias("n"))), "lang")
    big = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.call_function("div", (big("a") * big("n") * F.lit(1000).cast("decimal(4,0)")).cast("decimal(38,0)"), (big("l") * big("r")).cast("decimal(38,0)"))
    weakest = parted.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("s"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = weakest.select("lang", "phrase", "a", "s.l", "s.r", "n", "s.score").withColumn("rank", place)
    kept = ranked if most is None else ranked.where(F.col("rank") <= most)
    return kept.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
