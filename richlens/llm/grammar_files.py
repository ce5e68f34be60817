"""Token ids in compressed binary files, by Re-Pair grammars.

Each file row is a shard: the ids of neighbouring documents, in which frequent
pairs of ids were replaced again and again by new symbols.  The row keeps the
rules (the pair behind each new symbol), how many ids each symbol expands to,
the remaining symbols and the documents with their token counts.  Expansion
lengths let a reader find the symbols that cover any range of ids and expand
only those.  Files are Parquet tables with binary columns, so Spark commits
them whole and reads them from any store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from richlens.llm.id_sets import broadcast_if_few
from richlens.llm.piece_codes import byte_level_codes
from richlens.llm.words import BASE
from richlens.sources.sinks import stored

SHARD_TOKENS = 1 << 20
LEAST_USES = 8
LEAST_GAIN = 0.05


def _slots(pairs: np.ndarray) -> np.ndarray:
    """A 16-bit hash of each pair, to leave most pairs out before an exact search."""
    return (pairs.view(np.uint64) * np.uint64(BASE)) >> np.uint64(48)


def compress(ids: np.ndarray, first_free: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rules, lengths, symbols): symbol ``first_free + k`` stands for the pair
    ``rules[k]`` and expands to ``lengths[k]`` ids.

    A round replaces all pairs with at least a 32nd of the uses of the most
    frequent one, left to right without overlap, and rounds go on while pairs
    occur ``LEAST_USES`` times and a round shortens the text by ``LEAST_GAIN``.
    """
    symbols = ids.astype(np.int64)
    rules, lengths = [np.zeros((0, 2), np.int64)], np.zeros(0, np.int64)
    while len(symbols) > 1:
        pairs = symbols[:-1] << 32 | symbols[1:]
        ordered = np.sort(pairs)
        firsts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        uses = np.diff(np.append(firsts, len(ordered)))
        frequent = ordered[firsts[uses >= max(LEAST_USES, uses.max() // 32)]]
        if not len(frequent):
            break
        flags = np.zeros(1 << 16, bool)
        flags[_slots(frequent)] = True
        at = np.flatnonzero(flags[_slots(pairs)])
        near = np.minimum(np.searchsorted(frequent, pairs[at]), len(frequent) - 1)
        hit = frequent[near] == pairs[at]
        at, near = at[hit], near[hit]
        starts_run = np.append(True, np.diff(at) > 1)
        run_start = np.maximum.accumulate(np.where(starts_run, np.arange(len(at)), 0))
        free = (np.arange(len(at)) - run_start) % 2 == 0
        at, near = at[free], near[free]
        new = np.stack([frequent >> 32, frequent & 0xFFFFFFFF], axis=1)
        known = np.concatenate([np.ones(first_free, np.int64), lengths])
        symbols[at] = first_free + len(lengths) + near
        lengths = np.concatenate([lengths, known[new].sum(axis=1)])
        rules.append(new)
        before = len(symbols)
        symbols = np.delete(symbols, at + 1)
        if before - len(symbols) < LEAST_GAIN * before:
            break
    return np.concatenate(rules), lengths, symbols


def expand(rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, first_free: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop`` (exclusive), expanding only the symbols that cover them."""
    sizes = np.ones(len(symbols), np.int64)
    composed = symbols >= first_free
    sizes[composed] = lengths[symbols[composed] - first_free]
    ends = np.cumsum(sizes)
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped, own, sizes = int(ends[a - 1]) if a else 0, symbols[a:b], sizes[a:b]
    made = np.flatnonzero(own >= first_free)
    # Each symbol in use is expanded once, behind the plain ids; all places then copy from there.
    used = np.zeros(len(lengths), bool)
    used[own[made] - first_free] = True
    names = np.flatnonzero(used)
    content = np.concatenate([own, _expanded(rules, names + first_free, first_free)])
    places = np.zeros(len(lengths), np.int64)
    places[names] = len(own) + np.cumsum(lengths[names]) - lengths[names]
    source = np.arange(len(own))
    source[made] = places[own[made] - first_free]
    ids = content[np.repeat(source - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    return ids[start - skipped : stop - skipped]


def _expanded(rules: np.ndarray, ids: np.ndarray, first_free: int) -> np.ndarray:
    """Symbols replaced by their pairs until only ids are left."""
    while (made := ids >= first_free).any():
        places = np.cumsum(1 + made) - 1 - made
        out = np.empty(len(ids) + int(made.sum()), np.int64)
        out[places] = ids
        pairs = rules[ids[made] - first_free]
        out[places[made]], out[places[made] + 1] = pairs[:, 0], pairs[:, 1]
        ids = out
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes every whole text, ends each document with ``end_id`` and writes the
    shards to ``path`` in ascending order of the ids (null first).

    A null or empty text is a document of one token, the end id.  Shards close
    once they hold ``SHARD_TOKENS`` ids; a longer document is a shard of its own.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part, number = byte_level_codes(tokenizer_file), TaskContext.get().partitionId(), 0
        first_free = 1 << 17
        names: list = []
        texts: list[np.ndarray] = []
        held = 0

        def shard() -> pa.RecordBatch:
            counts = [len(x) for x in texts]
            rules, lengths, symbols = compress(np.concatenate(texts), first_free)
            columns = [part, number, names, counts, first_free, *(x.astype("<i4").tobytes() for x in (rules, lengths, symbols))]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(columns, kinds)],
                                              ["part", "shard", "docs", "counts", "first_free", "rules", "lengths", "symbols"])

        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), codes.encode(batch.column(1))):
                names.append(name)
                texts.append(np.append(ids, np.int32(end_id)))
                held += len(ids) + 1
                if held >= SHARD_TOKENS:
                    yield shard()
                    names, texts, held, number = [], [], 0, number + 1
        if names:
            yield shard()

    docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).cast("string").alias("text")) \
        .repartitionByRange("doc").sortWithinPartitions("doc", "text") \
        .mapInArrow(shards, "part int, shard int, docs array<bigint>, counts array<bigint>, first_free int, rules binary, lengths binary, symbols binary") \
        .write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it),
    n_tokens (with the end id) and ids_crc32, the unsigned CRC-32 of its ids as
    little-endian 32-bit integers."""
    files = spark.read.parquet(path)
    sizes = files.select("part", "shard", F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("size"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")) \
        .select("part", F.coalesce(F.sum("size").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = sizes.join(parts, "part").select("part", "shard", (F.col("part_start") + F.coalesce(
        F.sum("size").over(before.partitionBy("part").orderBy("shard")), F.lit(0))).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules, lengths, symbols = (np.frombuffer(row[c], "<i4").astype(np.int64) for c in ("rules", "lengths", "symbols"))
                content = expand(rules.reshape(-1, 2), lengths, symbols, row["first_free"]).astype("<u4")
                counts = np.array(row["counts"], np.int64)
                ends = np.cumsum(counts)
                sums = [zlib.crc32(content[b - n : b]) for b, n in zip(ends, counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["docs"], pa.int64()), pa.array(ends - counts + row["shard_start"]), pa.array(counts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.join(broadcast_if_few(stored(starts, "shard_starts")), ["part", "shard"]).select("docs", "counts", "first_free", "rules", "lengths", "symbols", "shard_start") \
        .mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
