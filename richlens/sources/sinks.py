"""Writing tables and the ``key<TAB>value`` text reports.

Writes go through Spark's file commit protocol, so a task lost half-way is
simply rerun and a report folder only appears complete.  A report folder that
already exists is an error: a rerun never mixes with an older report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from richlens.functions.text import encode_spaces
from richlens.session import new_output_dir

# The separator between the value slots of the sector reports: three spaces.
SECTOR_SLOT_SEPARATOR = "   "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes ``df`` as a Parquet table at ``path``."""
    df.write.mode(mode).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new table in the shared work folder and read back.

    Cuts the lineage in a way that survives lost executors, and gives Spark the
    true size of the intermediate result for planning what follows.
    """
    path = new_output_dir(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_value_line(key: Column | str = "key", value: Column | str = "value") -> Column:
    """Key, tab, value as one unquoted text; a null slot is written empty."""
    k = F.coalesce(_col(key).cast("string"), F.lit(""))
    v = F.coalesce(_col(value).cast("string"), F.lit(""))
    return F.concat(k, F.lit("\t"), v)


def key_value_lines(df: DataFrame, key: Column | str = "key", value: Column | str = "value") -> DataFrame:
    """One text column ``value`` holding ``key<TAB>value``."""
    return df.select(key_value_line(key, value).alias("value"))


def write_key_value(df: DataFrame, path: str, key: Column | str = "key", value: Column | str = "value",
                    order: Sequence[Column] | None = None, group: str | None = None) -> None:
    """Writes ``key<TAB>value`` lines without header or quoting; fails if ``path`` exists.

    The write stays parallel (one part file per partition).  With ``group``
    each value of that column gets its own sub-folder (one report per run).
    With ``order`` the report is written as one ordered part file instead; use
    that only for small results such as one line per sector.
    """
    line = key_value_line(key, value).alias("value")
    if group is not None:
        df.select(F.col(group), line).write.partitionBy(group).text(path)
        return
    if order is None:
        df.select(line).write.text(path)
        return
    sort_cols = [o.alias(f"_s{i}") for i, o in enumerate(order)]
    ordered = df.select(line, *sort_cols).repartition(1).sortWithinPartitions(*[f"_s{i}" for i in range(len(order))])
    ordered.select("value").write.text(path)


def number_text(c: Column) -> Column:
    """A number as text; doubles in shortest round-trip form with at least one fraction digit."""
    return c.cast("string")


def format_country_report(summary: DataFrame) -> DataFrame:
    """key = country; value = ``cpi total n`` joined by single spaces."""
    value = F.concat_ws(" ", number_text(F.coalesce(F.col("cpi"), F.lit(0.0))),
                        number_text(F.col("total_worth")), number_text(F.col("n")))
    return summary.select(F.col("country").alias("key"), value.alias("value"))


def sector_value(category: Column, pct: Column, n: Column, total: Column, mean: Column, top: Column) -> Column:
    """The six value slots of a sector report joined by three spaces; null slots are empty."""
    slots = [category, pct, number_text(n), number_text(total), number_text(mean), top]
    return F.concat_ws(SECTOR_SLOT_SEPARATOR, *[F.coalesce(s, F.lit("")) for s in slots])


def format_sector_summary_report(summary: DataFrame) -> DataFrame:
    """The legacy summary format: key = sector with white space written as ``_``;
    value = ``""``, ``0.0%``, n, total, mean and the richest name (``_`` for spaces)."""
    value = sector_value(F.lit(""), F.lit("0.0%"), F.col("n"), F.col("total_worth"), F.col("avg_worth"),
                         encode_spaces(F.col("top_person")))
    return summary.select(encode_spaces(F.col("category")).alias("key"), value.alias("value"))


def format_sector_share_report(shares: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The share format: key = idx; value = sector, ``pct%``, n, total, mean and name.

    ``keep`` names columns passed through (such as the run a row belongs to).
    """
    pct = F.when(F.col("pct").isNotNull(), F.concat(number_text(F.col("pct")), F.lit("%")))
    value = sector_value(F.col("category"), pct, F.col("n"), F.col("total_worth"), F.col("avg_worth"), F.col("top_person"))
    return shares.select(*keep, F.col("idx").cast("string").alias("key"), value.alias("value"), F.col("idx").alias("_idx"))
