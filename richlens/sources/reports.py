"""Reading text reports saved by earlier runs back into typed rows.

A saved report is a folder of part files with ``key<TAB>value`` lines.  The
readers always take a whole folder (every part file), never a single part.
Lines are split at runs of white space; malformed lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from richlens.functions.numbers import INTEGER, PRINTED_DOUBLE
from richlens.functions.text import decode_spaces, drop_final_cr, split_whitespace
from richlens.operators.cleaning import fill_default, keep_field_count


def report_fields(value: Column | str = "value") -> Column:
    """Fields of a report line: final CR dropped, split at runs of white space."""
    v = F.col(value) if isinstance(value, str) else value
    return split_whitespace(drop_final_cr(v))


def _is(text: Column, pattern: str) -> Column:
    return text.rlike(f"\\A{pattern}\\z")


def run_of(file_name: Column | str = "file_name") -> Column:
    """The run a saved part file belongs to: its path before the last ``/``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, "\\A(.*)/[^/]*\\z", 1)


def parse_saved_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Keeps lines of exactly two integer fields and adds ``key`` (int) and ``n`` (bigint).

    ``07`` reads as 7; signs are allowed; padded, short, long and non-numeric
    lines are skipped, as are values that do not fit the types.
    """
    pairs = keep_field_count(lines.withColumn("_fields", report_fields(value)), "_fields", 2)
    k, n = F.get("_fields", 0), F.get("_fields", 1)
    typed = pairs.where(_is(k, INTEGER) & _is(n, INTEGER)).withColumn("key", k.try_cast("int")) \
        .withColumn("n", n.try_cast("bigint")).drop("_fields")
    return typed.where(F.col("key").isNotNull() & F.col("n").isNotNull())


def parse_saved_sector_summary(lines: DataFrame, value: str = "value", allow_empty_name: bool = False) -> DataFrame:
    """Keeps lines of six fields with integers in fields 2 and 3 and a number
    (``7195.0`` or ``2.0E7``) in field 4, and adds category, n, total_worth, avg_worth and top_person.

    Category (field 0) and name (field 5) have every ``_`` turned into a space;
    field 1 (the placeholder share) is ignored.  ``allow_empty_name`` also
    keeps five-field lines, written for sectors without a richest person.
    """
    f = report_fields(value)
    sizes = (F.size(f) == 6) | ((F.size(f) == 5) if allow_empty_name else F.lit(False))
    ok = sizes & _is(F.get(f, 2), INTEGER) & _is(F.get(f, 3), INTEGER) & _is(F.get(f, 4), PRINTED_DOUBLE)
    typed = lines.where(ok).select(
        "*",
        decode_spaces(F.get(f, 0)).alias("category"),
        F.get(f, 2).try_cast("bigint").alias("n"),
        F.get(f, 3).try_cast("bigint").alias("total_worth"),
        F.get(f, 4).try_cast("double").alias("avg_worth"),
        decode_spaces(F.get(f, 5)).alias("top_person"),
    )
    return typed.where(F.col("n").isNotNull() & F.col("total_worth").isNotNull())


def parse_saved_shares(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``idx``, pct, n, total_worth and avg_worth of sector share lines; all are null if
    a line doesn't read as index, tab, then sector, share, count, total, mean and name
    joined by three spaces."""
    number = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
    pattern = rf"(?s)\A([+-]?\d+)\t.*?   ({number})%   ([+-]?\d+)   ([+-]?\d+)   ({number})   .*\z"
    kinds = {"idx": "bigint", "pct": "double", "n": "bigint", "total_worth": "bigint", "avg_worth": "double"}
    typed = {name: F.regexp_extract(drop_final_cr(value), pattern, k).try_cast(kind) for k, (name, kind) in enumerate(kinds.items(), 1)}
    read = typed["idx"].isNotNull() & (typed["n"] > 0) & typed["total_worth"].isNotNull()
    return lines.select("*", *[F.when(read, c).alias(name) for name, c in typed.items()])


def read_key_value_report(spark: SparkSession, path: str) -> DataFrame:
    """A written ``key<TAB>value`` report folder (all part files) as key, value columns.

    Values never hold a tab, so a line is cut at its last one.
    """
    lines = spark.read.text(path)
    return lines.select(F.regexp_extract("value", "(?s)\\A(.*)\\t", 1).alias("key"), F.substring_index("value", "\t", -1).alias("value"))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """A saved count report folder as key (int) and n (bigint), malformed lines skipped."""
    return parse_saved_counts(spark.read.text(path)).select("key", "n")


def read_sector_summary(spark: SparkSession, path: str) -> DataFrame:
    """A saved sector summary report folder as typed summary rows."""
    rows = parse_saved_sector_summary(spark.read.text(path), allow_empty_name=True)
    return fill_default(rows.select("category", "n", "total_worth", "avg_worth", "top_person"), "top_person", "")
