"""Set-similarity search with MinHash and locality-sensitive hashing.

Each item gets one 64-bit hash, folded to 31 bits; ``bands * rows`` MinHash
functions are then affine maps ``(a * h + b) mod (2^31 - 1)`` of it, with
fixed coefficients drawn from a seeded generator.  The maps are plain column
arithmetic (well inside 64 bits) and the per-set minimum is an ordinary
aggregate, so the whole signature runs in generated code and combines
partially in each task.

Sets that agree on all values of at least one band are candidates; for a true
Jaccard similarity s the chance of becoming a candidate is
1 - (1 - s^rows)^bands, above 0.99 for s >= 0.9 with the default 10 bands of
9 rows.  Each candidate pair is verified with its exact Jaccard similarity, so
no reported pair is below the threshold and the reported similarity is exact.
Candidates come from a join on (band, bucket) -- a shuffle by bucket -- rather
than from comparing every pair of sets, and exact copies are collapsed before
the search so that a set copied many times does not flood its buckets.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 10 bands of 9 rows: 90 MinHash columns, which keeps the signature aggregate
# under Spark's field limit for generated code (100).
DEFAULT_BANDS = 10
DEFAULT_ROWS = 9
MERSENNE_31 = (1 << 31) - 1


def hash_coefficients(size: int, seed: int = 20240607) -> list[tuple[int, int]]:
    """``size`` pairs (a, b) with 1 <= a < p and 0 <= b < p, p = 2^31 - 1."""
    rng = random.Random(seed)
    return [(rng.randrange(1, MERSENNE_31), rng.randrange(0, MERSENNE_31)) for _ in range(size)]


def item_hash(item: Column) -> Column:
    """A 31-bit hash of an item."""
    return F.xxhash64(item).bitwiseAND(F.lit(MERSENNE_31))


def minhash_signatures(items: DataFrame, id_col: str, item_col: str, size: int, min_items: int = 1) -> DataFrame:
    """(id, sig) with ``sig`` an array of ``size`` MinHash values per id, from
    one row per distinct (id, item); ids with fewer than ``min_items`` items are
    left out."""
    hashed = items.select(F.col(id_col).alias("id"), item_hash(F.col(item_col)).alias("h"))
    mins = [F.min((F.col("h") * a + b) % MERSENNE_31).alias(f"m{i}") for i, (a, b) in enumerate(hash_coefficients(size))]
    per_set = hashed.groupBy("id").agg(F.count(F.lit(1)).alias("_items"), *mins).where(F.col("_items") >= min_items)
    return per_set.select("id", F.array(*[F.col(f"m{i}") for i in range(size)]).alias("sig"))


def band_buckets(signature: Column, bands: int, rows: int) -> Column:
    """One hash per band of ``rows`` consecutive signature values."""
    return F.array(*[F.xxhash64(*[signature[b * rows + r] for r in range(rows)]) for b in range(bands)])


def jaccard(a: str, b: str) -> Column:
    inter = F.size(F.array_intersect(F.col(a), F.col(b)))
    union = F.size(F.array_union(F.col(a), F.col(b)))
    return inter / union


def similar_set_pairs(sets: DataFrame, threshold: float, bands: int = DEFAULT_BANDS, rows: int = DEFAULT_ROWS,
                      min_items: int = 1) -> DataFrame:
    """(id_a, id_b, similarity), id_a < id_b, for distinct sets (id, items) whose
    exact Jaccard similarity is at least ``threshold``, found through LSH
    candidates and verified exactly."""
    members = sets.select("id", F.explode(F.col("items")).alias("item"))
    signed = minhash_signatures(members, "id", "item", bands * rows, min_items)
    buckets = signed.select("id", F.posexplode(band_buckets(F.col("sig"), bands, rows)).alias("band", "bucket"))
    left = buckets.select(F.col("id").alias("id_a"), "band", "bucket")
    right = buckets.select(F.col("id").alias("id_b"), "band", "bucket")
    candidates = left.join(right, on=["band", "bucket"]).where(F.col("id_a") < F.col("id_b")) \
        .select("id_a", "id_b").distinct()
    items_a = sets.select(F.col("id").alias("id_a"), F.col("items").alias("items_a"))
    items_b = sets.select(F.col("id").alias("id_b"), F.col("items").alias("items_b"))
    scored = candidates.join(items_a, on="id_a").join(items_b, on="id_b") \
        .select("id_a", "id_b", jaccard("items_a", "items_b").alias("similarity"))
    return scored.where(F.col("similarity") >= threshold)


def equal_sets(sets: DataFrame, id_col: str, items: str, min_items: int = 1) -> tuple[DataFrame, DataFrame]:
    """Groups of ids with the same set of items: (first, items) per group, with the
    least id as ``first``, and (id, first) per id.  Sets with fewer than
    ``min_items`` items take no part; they are dropped after the grouping, because
    a filter before it would build the item arrays twice."""
    canon = sets.select(F.col(id_col).alias("id"),
                        F.coalesce(F.array_sort(F.col(items)), F.array().cast("array<string>")).alias("items"))
    groups = canon.groupBy("items").agg(F.min("id").alias("first"), F.max(F.size("items")).alias("n_items")) \
        .where(F.col("n_items") >= min_items).select("first", "items")
    return groups, canon.join(groups, on="items").select("id", "first")


def near_duplicate_pairs(sets: DataFrame, id_col: str, items: str, threshold: float,
                         bands: int = DEFAULT_BANDS, rows: int = DEFAULT_ROWS, min_items: int = 1) -> DataFrame:
    """(id_a, id_b, similarity) with id_a < id_b for sets whose exact Jaccard
    similarity is at least ``threshold``.

    ``sets`` has one row per id with an array of distinct items; sets with
    fewer than ``min_items`` items take no part.  Exact copies are collapsed
    first: ids are grouped by their sorted item array (a map-side combined
    aggregate), and the search and verification run on one representative per
    distinct set.  Pairs are then expanded to the ids behind each pair of
    representatives, and ids sharing one set pair up with similarity 1.0, so
    the work beyond the required output grows with the distinct sets, however
    many copies one set has.
    """
    groups, copies = equal_sets(sets, id_col, items, min_items)
    distinct_sets = groups.select(F.col("first").alias("id"), "items")
    rep_pairs = similar_set_pairs(distinct_sets, threshold, bands, rows)
    side_a = copies.select(F.col("first").alias("id_a"), F.col("id").alias("x"))
    side_b = copies.select(F.col("first").alias("id_b"), F.col("id").alias("y"))
    across = rep_pairs.join(side_a, on="id_a").join(side_b, on="id_b") \
        .select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity")
    one = copies.select("first", F.col("id").alias("id_a"))
    other = copies.select("first", F.col("id").alias("id_b"))
    within = one.join(other, on="first").where(F.col("id_a") < F.col("id_b")) \
        .select("id_a", "id_b", F.lit(1.0).alias("similarity"))
    return across.unionByName(within)
