"""Sets of ids: joining large tables of texts with them, and drawing bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# About 40 MB in each executor.
MOST_BROADCAST_IDS = 1_000_000


def broadcast_if_few(ids: DataFrame) -> DataFrame:
    """``ids`` (a stored table of a few number columns), marked for broadcast if it has at most
    ``MOST_BROADCAST_IDS`` rows, so that a join need not move the texts.  More ids
    join by a shuffle."""
    return F.broadcast(ids) if ids.count() <= MOST_BROADCAST_IDS else ids


def drawn(rows: DataFrame, id_col: str, most: int, purpose: str, per: str | None = None) -> DataFrame:
    """At most ``most`` distinct ids (and their ``per`` values, up to ``most`` for each),
    drawn by a hash of the id and ``purpose``, with the hash as ``draw``.

    A first cut by the hash leaves about twice as many rows as asked for, so the
    final ranking is small however large the table is.
    """
    keys = [id_col, per] if per else [id_col]
    group = F.col(per) if per else F.lit("all")
    rows = rows.select(*keys, group.alias("_group")).where(F.col(id_col).isNotNull() & F.col("_group").isNotNull())
    counts = {r["_group"]: r["count"] for r in rows.groupBy("_group").count().collect()}
    if not counts:
        return rows.select(*keys, F.lit(0).cast("bigint").alias("draw"))
    share = F.create_map(*[F.lit(x) for group, n in counts.items() for x in (group, min(1.0, (2 * most + 50) / n))])
    draw = F.xxhash64(F.col(id_col), F.lit(purpose))
    near = rows.withColumn("draw", draw).where(F.pmod("draw", F.lit(1 << 30)) < share[F.col("_group")] * (1 << 30)).distinct()
    place = F.row_number().over(Window.partitionBy("_group").orderBy("draw", id_col))
    return near.withColumn("_place", place).where(F.col("_place") <= most).select(*keys, "draw")
