"""Choosing one row per key.

The chosen row is the minimum of a struct (ordering keys first, then the
payload) per key.  That is an ordinary aggregate: it combines partially in each
task, so a key with millions of rows never has to be sorted in one task, which a
``row_number()`` window over the key would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc_key(col: Column, nulls_lowest: bool = True) -> list[Column]:
    """Ordering columns that make ``min`` pick the greatest value of an integral column.

    The bitwise complement reverses the order of every 64-bit value without the
    overflow that negating the least value would raise; with ``nulls_lowest``
    a null sorts after every value.
    """
    if nulls_lowest:
        return [col.isNull(), F.bitwise_not(col)]
    return [col.isNotNull(), F.bitwise_not(col)]


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row least in ``order`` (compared left to right,
    ascending, nulls first), all columns unchanged.

    Columns of ``order`` should break every tie between rows that differ; rows
    identical in ``order`` and payload are interchangeable.
    """
    payload = [c for c in df.columns if c not in keys]
    key_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    best = F.min(F.struct(key_struct.alias("o"), F.struct(*[F.col(c) for c in payload]).alias("row")))
    picked = df.groupBy(*keys).agg(best.alias("_best"))
    return picked.select(*keys, *[F.col(f"_best.row.{c}").alias(c) for c in payload]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row greatest in ``by`` (e.g. observed_at, update_id)."""
    payload = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[F.col(b).alias(f"_by{i}") for i, b in enumerate(by)],
                          F.struct(*[F.col(c) for c in payload]).alias("row")))
    picked = df.groupBy(*keys).agg(best.alias("_best"))
    return picked.select(*keys, *[F.col(f"_best.row.{c}").alias(c) for c in payload]).select(*df.columns)


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key for inputs whose rows with equal keys are identical copies
    (redelivered messages).  Planned as a hash aggregate on the key."""
    return df.dropDuplicates(list(keys))
