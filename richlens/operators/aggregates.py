"""Keyed aggregates.

Each aggregate is a Column builder, so a summary of several measures stays a
single ``groupBy`` with map-side partial aggregation (a hot key is combined in
every task before the shuffle) and never becomes a join of separate results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: str | Sequence[str], col: str, name: str = "total") -> DataFrame:
    """64-bit integer total of ``col`` per key; 0 when every value is null."""
    return df.groupBy(*_keys(keys)).agg(F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias(name))


def regroup_counts(counts: DataFrame, key: str | Column, n: str = "n", name: str = "n") -> DataFrame:
    """Adds existing counts up to a coarser key (sums the weights, does not count rows)."""
    return counts.groupBy(_col(key)).agg(F.sum(n).cast("bigint").alias(name))


def truncated_mean(total: Column | str, count: Column | str) -> Column:
    """``total / count`` with the quotient truncated toward zero, as a double.

    Integer division keeps it exact for any 64-bit totals, so 525300 over 73
    gives 7195.0 and -7 over 2 gives -3.0.  Null when the count is 0.
    """
    t, n = _col(total), _col(count)
    return F.when(n != 0, F.call_function("div", t, n).cast("double"))


def top_label(label: Column | str, measure: Column | str) -> Column:
    """Arg-max aggregate: the label with the greatest positive measure.

    Ties go to the smallest label; null when no measure is positive.  It is the
    minimum of (-measure, label) over rows with a positive measure, which is
    deterministic and combines partially in every task.
    """
    lab, m = _col(label), _col(measure)
    best = F.min(F.when(m > 0, F.struct((-m).alias("k"), lab.alias("v"))))
    return best["v"]


def top_measure(measure: Column | str) -> Column:
    """The greatest positive measure, null if none (the companion of :func:`top_label`)."""
    m = _col(measure)
    return F.max(F.when(m > 0, m))


def first_by(value: Column | str, order: Column | str | None = None) -> Column:
    """The value of the row with the least ``order``; ties to the least value.

    Without an order, the least value.
    """
    v = _col(value)
    if order is None:
        return F.min(v)
    return F.min(F.struct(_col(order).alias("o"), v.alias("v")))["v"]


def truncated_mean_by(df: DataFrame, keys: str | Sequence[str], col: str, name: str = "mean") -> DataFrame:
    """Per key, integer total over count truncated toward zero, as a double."""
    agg = df.groupBy(*_keys(keys)).agg(F.sum(col).alias("_t"), F.count(col).alias("_n"))
    return agg.select(*_keys(keys), truncated_mean("_t", "_n").alias(name))


def top_label_by(df: DataFrame, keys: str | Sequence[str], label: str, measure: str) -> DataFrame:
    """Per key, the label with the greatest positive measure (ties to the smallest label)."""
    return df.groupBy(*_keys(keys)).agg(top_label(label, measure).alias(label))


def first_by_key(df: DataFrame, keys: str | Sequence[str], col: str, order: str | None = None) -> DataFrame:
    """Per key, the value of ``col`` on the row with the least ``order``."""
    return df.groupBy(*_keys(keys)).agg(first_by(col, order).alias(col))


def grand_total(df: DataFrame, col: str, name: str = "total") -> DataFrame:
    """One row: the 64-bit total of ``col`` over the whole input."""
    return df.agg(F.sum(col).cast("bigint").alias(name))


def group_valid(df: DataFrame, key: Column, valid: Column, name: str, *aggs: Column) -> DataFrame:
    """Aggregates per ``key`` the rows that pass ``valid``.

    Rows that fail fall into one group with a null key, dropped after the
    aggregate.  Filtering first would be the obvious plan, but Spark copies a
    filter on computed columns below the projection that computes them (a parse,
    a split) and so computes them twice; grouping first computes them once and
    costs one extra group.
    """
    ok = F.coalesce(valid, F.lit(False))
    grouped = df.groupBy(F.when(ok, key).alias(name)).agg(F.max(ok).alias("_valid"), *aggs)
    return grouped.where(F.col("_valid")).drop("_valid")
