"""Exact nearest vectors by inner product, pruned by segment statistics.

A vector is cut into equal segments, and each segment is described by its mean
and its deviation.  For two vectors these bound the inner product from above,
the tighter the more segments there are.  A query takes a first threshold from
the candidates with the best coarse bounds, drops all candidates whose bound
lies below it, level by level from coarse to fine, and computes exact products
for the survivors only.

Vectors travel in blocks; each block of queries meets each block of candidates
once, and only the best few of every meeting go on to the final ranking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from richlens.sources.sinks import stored

BLOCK_VECTORS = 2048
LEVELS = (1, 4, 16)
PILOTS = 16


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner products bound those of ``vectors`` from above: per segment
    mean and deviation, scaled by the root of its length."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.stack([f(p, axis=1) * np.sqrt(p.shape[1]) for f in (np.mean, np.std) for p in parts], axis=1)


def best_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query position, vector position, product) of each query's ``k`` largest
    products with vectors of other rows, ties to smaller ids.  ``query_ids`` and
    ``vector_ids`` have a column for the id and one for the row.  Products are exact:
    beyond 2^53 they are added up as whole numbers."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1]
    exact = (lambda rows, q: vectors[rows] @ queries[q]) if largest < 2**53 else \
        (lambda rows, q: vectors[rows].astype(np.int64) @ queries[q].astype(np.int64))
    coarse = [segment_statistics(vectors, s) for s in LEVELS]
    asked = [segment_statistics(queries, s) for s in LEVELS]
    for q, row in enumerate(query_ids[:, 1]):
        left = np.flatnonzero(vector_ids[:, 1] != row)
        if len(left) > k:
            bounds = coarse[-1][left] @ asked[-1][q]
            pilots = left[np.argpartition(-bounds, min(k + PILOTS, len(left)) - 1)[: k + PILOTS]]
            least = np.partition(exact(pilots, q), -k)[-k]
            for level, own in zip(coarse, asked):
                bounds = level[left] @ own[q]
                left = left[bounds + 1e-9 * np.abs(bounds) + 0.5 >= least]
        products = exact(left, q)
        for at in np.lexsort([vector_ids[left, 0], -products])[:k]:
            yield q, int(left[at]), int(products[at])


def _blocks(vectors: DataFrame) -> DataFrame:
    """Rows of up to ``BLOCK_VECTORS`` vectors of one length: size, ids and values."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = np.stack([c.to_numpy() for c in batch.columns[:2]], axis=1), batch.column(2)
            sizes = values.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                for at in range(0, len(rows), BLOCK_VECTORS):
                    own = rows[at : at + BLOCK_VECTORS]
                    matrix = values.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False)
                    yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([ids[own].tobytes()]), pa.array([matrix.tobytes()])],
                                                     ["size", "ids", "vectors"])

    return vectors.mapInArrow(pack, "size int, ids binary, vectors binary")


def top_products(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that meets the SQL condition
    ``is_query`` the ``k`` other rows with the largest inner products.

    Each component x counts as floor(``scale`` * x), so scores are exact whole
    numbers.  Ties go to the smaller id; fewer than ``k`` other rows are all
    returned.  Rows without an id, null or empty vectors, and vectors with a
    null or non-finite component take no part; vectors of different lengths
    never meet.  Rows that share an id are rows of their own: each may be found,
    and each that asks gets its own ``k`` rows.
    """
    values = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    sound = F.forall(F.col(vector_col).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Stored, because row numbers change when rows are read in another order.
    whole = stored(vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & sound)
                   .select("*", F.monotonically_increasing_id().alias("_row")), "vectors")
    lanes = max(1, min(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-whole.count() // BLOCK_VECTORS)))
    packed = lambda rows: _blocks(rows.select(F.col(id_col).cast("bigint"), "_row", values.alias("v")))
    candidates = packed(whole).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)))
    every_lane = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(lanes - 1).cast("bigint")))
    queries = packed(whole.where(is_query)).select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), every_lane.alias("lane"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[c], np.int64).reshape(-1, 2) for c in ("query_ids", "ids"))
                asked, own = (np.frombuffer(row[c]).reshape(-1, row["size"]) for c in ("queries", "vectors"))
                found = np.array(list(best_products(asked, query_ids, own, ids, k)), np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[found[:, 0], 0]), pa.array(query_ids[found[:, 0], 1]), pa.array(ids[found[:, 1], 0]), pa.array(found[:, 2])],
                                                 ["query_id", "row", "vec_id", "score"])

    met = candidates.join(queries, ["size", "lane"]).select("size", "query_ids", "queries", "ids", "vectors")
    best = met.mapInArrow(search, "query_id bigint, row bigint, vec_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
