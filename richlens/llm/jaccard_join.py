"""Groups of texts whose word n-gram sets overlap by at least a given percentage.

Exactly equal sets are one node from the start.  Different sets that can reach
the percentage meet in a block: they share at least one key, a hash of several
minimum hashes of the set, and the number of keys follows from the percentage
so that a pair just at it is missed with a probability below one in a billion.
Each block is then dealt into tiles of bounded size.  Inside a tile the sets
stand in order of size, and each set faces only the band of sizes that can
still reach the percentage; the differing bits of two hashed bitmap signatures
bound the overlap from above; survivors are settled by intersecting the sorted
arrays.  Only links that join two groups are written, never all pairs of a
group, so a large group of near copies costs as many links as it has members.

Texts of one template can share keys without reaching the percentage, and then
form blocks as large as the corpus.  A block too large for one tile is therefore
cut again by its rarest shingles: in any common order, two sets that reach the
percentage share one of their first members, so with frequent members last, the
template's own shingles hold nothing together.  This loses no link, and texts
do not move for it.

A block that is still too large is dealt out by hash, and every tile also gets
the same few dozen pivots of the block, through which the parts of one group
find each other.  Sets that are still outside the block's main group afterwards
are compared with all tiles, so that no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from richlens.llm.id_sets import broadcast_if_few
from richlens.llm.words import BASE, mixed, text_shingles
from richlens.operators.components import connected_components
from richlens.sources.sinks import stored

KEY_HASHES = 5
MISS_PROBABILITY = 1e-9
SIGNATURE_BITS = 2048
TILE_SETS = 2048
TILE_SHINGLES = 1 << 22
PIVOTS = 48
# Counters of shingles, 8 MB; sharing a counter changes the order of shingles, not the result.
COUNTERS = 1 << 20


def key_count(percent: int) -> int:
    """Keys a set needs so that a pair at ``percent`` shares one but for ``MISS_PROBABILITY``."""
    return math.ceil(math.log(MISS_PROBABILITY) / math.log1p(-((percent / 100) ** KEY_HASHES)))


def _set_keys(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The keys of one non-empty set of shingle hashes."""
    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        spread = short[at : at + 4096] * factors[:, None]
        spread ^= spread >> np.uint32(15)
        low = np.minimum(low, spread.min(axis=1))
    rows = low.reshape(-1, KEY_HASHES).astype(np.uint64)
    weights = np.cumprod(np.full(KEY_HASHES, BASE, np.uint64))
    return mixed((rows * weights).sum(axis=1) + np.arange(len(rows), dtype=np.uint64))


def shingle_sets(docs: DataFrame, width: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: node (the id), n_shingles, two hashes that identify the set, and its keys."""
    factors = (mixed(np.arange(1, KEY_HASHES * key_count(percent) + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, keys = [], [], [], []
            for found in text_shingles(batch.column(1), width):
                sizes.append(len(found))
                first.append(found.sum(dtype=np.uint64))
                second.append(mixed(found).sum(dtype=np.uint64))
                keys.append(_set_keys(found, factors).view(np.int64) if len(found) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(first, np.uint64).view(np.int64)),
                pa.array(np.array(second, np.uint64).view(np.int64)), pa.array(keys, pa.list_(pa.int64()))],
                ["node", "n_shingles", "set_a", "set_b", "keys"])

    return docs.select(F.col(id_col).cast("bigint").alias("node"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(sets, "node bigint, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>")


def _blocks(keyed: DataFrame) -> DataFrame:
    """(node, block) of the nodes that share a key with another, directly or through others."""
    shared = keyed.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    meetings = keyed.join(shared.select("key", "least"), "key").where("least < node") \
        .select(F.col("least").alias("src"), F.col("node").alias("dst")).distinct()
    return connected_components(meetings).select("node", F.col("component").alias("block"))


def rare_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, shingle): the rarest shingles of every text (node, text), so many that two texts
    that share ``percent`` of their union have one in common; without those that stand in one text only."""
    counters = np.uint64(COUNTERS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for found in text_shingles(batch.column(0), width):
                np.add.at(total, (found % counters).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    counted = texts.select("text").mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    uses = np.zeros(COUNTERS, np.int64)
    uses[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(uses)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found in text_shingles(batch.column(1), width):
                often = shared.value[(found % counters).astype(np.int64)]
                first = np.lexsort((found, often))[: len(found) - -(-percent * len(found) // 100) + 1]
                rows.append(found[first[often[first] > 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int64()))], ["node", "shingles"])

    return texts.select("node", "text").mapInArrow(rarest, "node bigint, shingles array<bigint>").select("node", F.explode("shingles").alias("shingle"))


def _dealt(blocks: DataFrame, sizes: DataFrame) -> DataFrame:
    """``blocks`` (node, block) with the number of tiles of each block, the node's own tile and whether it is a pivot."""
    tiles = blocks.join(sizes, "node").groupBy("block").agg(F.count(F.lit(1)).alias("members"), F.greatest(
        F.ceil(F.count(F.lit(1)) / TILE_SETS), F.ceil(F.sum("n") / TILE_SHINGLES)).cast("int").alias("tiles"))
    draw = F.xxhash64("node")
    return stored(blocks.join(tiles, "block").withColumn("own", F.pmod(draw, F.col("tiles")).cast("int"))
                  .withColumn("pivot", (F.col("tiles") > 1) & (F.pmod(F.shiftright(draw, 20), F.col("members")) < PIVOTS)), "blocks")


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Per set a bitmap: a bit is on if an odd number of members hash to it, so two
    bitmaps differ in at most as many bits as the sets differ in members."""
    rows = [np.packbits((np.bincount((s % np.uint64(SIGNATURE_BITS)).astype(np.int64), minlength=SIGNATURE_BITS) & 1).astype(bool)) for s in sets]
    return np.stack(rows).view(np.uint64)


def tile_links(sets: list[np.ndarray], groups: np.ndarray, probes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (positions) that join the given groups; a pair counts if one of it is a probe."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, probes = [sets[k] for k in order], probes[order]
    groups = np.unique(groups[order], return_inverse=True)[1]
    sizes, bits, links = np.array([len(s) for s in sets]), _signatures(sets), []
    upto = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for i in range(len(sets)):
        rest = np.arange(i + 1, upto[i])
        rest = rest[(groups[rest] != groups[i]) & (probes[rest] | probes[i])]
        if not len(rest):
            continue
        differing = np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1, dtype=np.int64)
        both = sizes[rest] + sizes[i]
        most_shared = (both - differing) // 2
        for j in rest[(100 + percent) * most_shared >= percent * both]:
            if groups[j] != groups[i]:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    links.append((int(order[i]), int(order[j])))
                    groups[groups == groups[j]] = groups[i]
    return links


def _linked(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links found in each tile of ``members`` (node, block, tile, part, known, probe)."""

    def link(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        found = tile_links(list(text_shingles(table["text"], width)), table["known"].to_numpy(), table["probe"].to_numpy(), percent)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"src": pa.array(nodes[a], pa.int64()), "dst": pa.array(nodes[b], pa.int64())})

    return docs.join(members, "node").groupBy("block", "tile", "part").applyInArrow(link, "src bigint, dst bigint")


def jaccard_groups(docs: DataFrame, width: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, n_shingles, component_id) for every row of ``docs``.

    Words are what stands between white space, A-Z lower-cased.  A text's set
    holds its distinct runs of ``width`` words, or all its words as one run if
    they are fewer.  Two texts link when their sets share at least ``percent``
    of their union; component_id is the least id reachable by links.  A null,
    empty or blank text has an empty set and links with nothing.  Rows with one
    id are one node; a row without an id keeps a null component.
    """
    sets = stored(shingle_sets(docs, width, percent, id_col, text_col), "shingle_sets")
    filled = sets.where((F.col("n_shingles") > 0) & F.col("node").isNotNull())
    firsts = stored(filled.groupBy("set_a", "set_b").agg(F.min("node").alias("first"), F.max("n_shingles").alias("n")), "distinct_sets")

    keyed = filled.join(firsts.select("set_a", "set_b", F.col("first").alias("node")), ["set_a", "set_b", "node"], "left_semi") \
        .select("node", F.explode("keys").alias("key"))
    sizes = firsts.select(F.col("first").alias("node"), "n")
    texts = docs.select(F.col(id_col).cast("bigint").alias("node"), F.col(text_col).cast("string").alias("text"))
    dealt = _dealt(_blocks(keyed), sizes)
    large = dealt.where("tiles > 1")
    if not large.isEmpty():
        members = broadcast_if_few(large.select("node", "block"))
        rare = rare_shingles(texts.join(members, "node", "left_semi"), width, percent)
        finer = _blocks(stored(rare.join(members, "node").select("node", F.xxhash64("block", "shingle").alias("key")), "rare_shingles"))
        dealt = dealt.where("tiles = 1").unionByName(_dealt(finer, sizes))
    texts = texts.join(broadcast_if_few(dealt.select("node")), "node", "left_semi")
    everywhere = F.sequence(F.lit(0), F.col("tiles") - 1)
    first_round = dealt.select("node", "block", F.explode(F.when(F.col("pivot"), everywhere).otherwise(F.array("own"))).alias("tile"),
                               F.lit(0).alias("part"), F.col("node").alias("known"), F.lit(True).alias("probe"))
    links = stored(_linked(texts, first_round, width, percent), "links")

    large = dealt.where("tiles > 1")
    if not large.isEmpty():
        found = connected_components(links)
        known = stored(large.join(found, "node", "left").withColumn("known", F.coalesce("component", "node")), "known")
        main = known.groupBy("block", "known").agg(F.count(F.lit(1)).alias("c")) \
            .groupBy("block").agg(F.max_by("known", F.struct("c", "known")).alias("main"))
        placed = known.join(main, "block").withColumn("astray", F.col("known") != F.col("main"))
        strays = placed.where("astray").withColumn("part", F.col("own"))
        parts = strays.select("block", "part").distinct()
        second_round = strays.select("node", "block", F.explode(everywhere).alias("tile"), "part", "known", F.lit(True).alias("probe")) \
            .unionByName(placed.join(parts, "block").where(~F.col("astray") | (F.col("own") != F.col("part")))
                         .select("node", "block", F.col("own").alias("tile"), "part", "known", F.lit(False).alias("probe")))
        links = links.unionByName(stored(_linked(texts, second_round, width, percent), "links"))

    groups = connected_components(links).withColumnRenamed("node", "first")
    return sets.select("node", "n_shingles", "set_a", "set_b").join(firsts.drop("n"), ["set_a", "set_b"], "left") \
        .join(groups, "first", "left") \
        .select(F.col("node").alias(id_col), "n_shingles", F.when(F.col("n_shingles") == 0, F.col("node"))
                .otherwise(F.coalesce("component", "first")).alias("component_id"))
