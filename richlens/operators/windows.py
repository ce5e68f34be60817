"""Shares of a total, row indexes and key ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from richlens.sources.sinks import stored


def percent_of(value: Column | str, total: Column | str) -> Column:
    """``value * 100 / total`` in double arithmetic, in that order; null when the total is 0."""
    v = F.col(value) if isinstance(value, str) else value
    t = F.col(total) if isinstance(total, str) else total
    return F.when(t != 0, (v.cast("double") * 100) / t.cast("double"))


def share_of_total(df: DataFrame, col: str, name: str = "pct", partition_by: Sequence[str] = (),
                   small: bool = False) -> DataFrame:
    """Adds each row's percentage of the total of ``col`` (over ``partition_by`` groups).

    For a whole-table total the total is a scalar subquery: one aggregate
    (combined map-side) whose single value is inlined into the projection, so
    the rows keep their partitioning and never meet in one task.
    ``small=True`` uses a window instead, for inputs known to be small such as
    one row per sector.  With ``partition_by`` the totals per group are
    aggregated and joined back on the group keys.
    """
    keys = list(partition_by)
    if small:
        w = Window.partitionBy(*keys) if keys else Window.partitionBy()
        return df.withColumn(name, percent_of(F.col(col), F.sum(col).over(w)))
    if not keys:
        total = df.agg(F.sum(col).cast("double")).scalar()
        return df.withColumn(name, F.try_divide(F.col(col).cast("double") * 100, total))
    totals = df.groupBy(*keys).agg(F.sum(col).alias("_total"))
    joined = df.join(totals, on=keys, how="left")
    return joined.withColumn(name, percent_of(F.col(col), F.col("_total"))).drop("_total")


def with_row_index(df: DataFrame, order: Sequence[Column], name: str = "idx") -> DataFrame:
    """Numbers rows 0 to n-1 in ``order``.

    A global numbering puts every row in one task, so use it on summaries
    (one row per sector), never on raw tables.
    """
    w = Window.orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


def with_parallel_row_index(df: DataFrame, order: Sequence[Column], name: str = "idx") -> DataFrame:
    """Numbers rows 0 to n-1 in ``order`` for tables of any size.

    Rows are dealt to tasks by ranges of ``order`` and sorted inside each; a
    row's index is its position in its range plus the rows of all ranges before
    it.  The only global step sees one row per range.  ``order`` should break
    every tie, so that no range grows with equal rows.
    """
    position_bits = 33  # monotonically_increasing_id: partition number above, row position below
    placed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_row", F.monotonically_increasing_id())
                    .withColumn("_range", F.shiftright("_row", position_bits)), "numbered_rows")
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = sizes.select("_range", (before - F.col("_first")).alias("_shift"))
    return placed.join(shifts, "_range").withColumn(name, F.col("_row") + F.col("_shift")).select(*df.columns, name)


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Orders rows by the text of ``key`` (so ``101`` precedes ``18``)."""
    return df.orderBy(F.col(key).cast("string"))
