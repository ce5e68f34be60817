"""Raw list lines: reading text files and parsing CSV lines into typed people rows.

The list is published as CSV files.  ``read_lines`` loads any text files as one
row per line; ``parse_list_lines`` turns a table of lines (file_name, line_no,
value) into fields with a quote-aware split, and ``classify_list_lines``
decides for every line whether it is blank, a header, a typed person row or a
reject with a reason.  All of it is column expressions, so a file of any size
is split across tasks like any other input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from richlens.functions.csv import csv_fields, field, has_unclosed_quote
from richlens.functions.numbers import parse_decimal, parse_integer, parse_number
from richlens.functions.text import drop_final_cr
from richlens.operators.cleaning import drop_header_rows
from richlens.session import new_output_dir
from richlens.sources.sinks import stored, write_table
from richlens.sources.tables import RICH_LIST_LINES, table_path

# Positions of the list fields in a CSV line, and the column each becomes.
LIST_FIELDS = {
    "person_id": (0, "bigint"),
    "final_worth": (1, "bigint"),
    "category": (2, "string"),
    "person_name": (3, "string"),
    "age": (4, "int"),
    "country": (5, "string"),
    "cpi_country": (24, "double"),
}
MIN_FIELDS = 25
HEADER_WORTH = "finalWorth"

PEOPLE_COLUMNS = ["file_name", "line_no", *LIST_FIELDS]

REASON_UNCLOSED = "unclosed_quote"
REASON_SHORT = "short_line"
REASON_BAD_NUMBER = "bad_number"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, with the file it came from.

    Columns: file_name, value.  Lines split across tasks at any size.
    """
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), "value")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: file_name, line_no (from 1 in each file), value.

    Large files are read in blocks by many tasks.  Each line gets its position
    in its block; the line counts of the blocks before it make that the line
    number.  The lines are stored once, so both steps see the same blocks.
    """
    rows = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), "value")
    rows = stored(rows, "lines")
    blocks = rows.groupBy("file_name", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("block")) - F.col("n")
    shifts = stored(blocks.select("file_name", "block", (before - F.col("first") + 1).alias("shift")), "line_blocks")
    return rows.join(shifts, ["file_name", "block"]).select("file_name", (F.col("row") + F.col("shift")).alias("line_no"), "value")


def list_tables_from_files(spark: SparkSession, path: str, tables_dir: str | None = None) -> str:
    """Turns the published CSV files under ``path`` into a new tables folder with
    their lines, on which every job over raw list lines runs.  Returns the folder."""
    tables_dir = tables_dir or new_output_dir(spark, "list_tables")
    write_table(read_numbered_lines(spark, path), table_path(tables_dir, RICH_LIST_LINES))
    return tables_dir


def read_people_csv(spark: SparkSession, path: str, width: int = 28, on_bad_number: str = "null") -> DataFrame:
    """Typed people rows from CSV files with Spark's CSV reader.

    Quoted commas do not split fields, doubled quotes inside quotes become one
    (``escape='"'``), trailing empty fields survive and rows wider than the
    schema are kept (PERMISSIVE mode).  Header rows anywhere in a file are
    dropped by content, not by position.  Numbers that do not parse are null,
    or fail the job with ``on_bad_number="fail"``; to keep such lines with a
    reason, ingest the files' lines instead.
    """
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    raw = spark.read.csv(path, schema=schema, escape='"', mode="PERMISSIVE")
    rows = drop_header_rows(raw, {"_c1": HEADER_WORTH})
    return rows.select(*[_typed(F.col(f"_c{pos}"), typ, on_bad_number).alias(name) for name, (pos, typ) in LIST_FIELDS.items()])


def _typed(text: Column, typ: str, on_bad_number: str = "null") -> Column:
    if typ == "string":
        return text
    if on_bad_number == "fail":
        return parse_number(text, typ)
    if typ == "double":
        return parse_decimal(text, spaces=True)
    return parse_integer(text, to=typ, spaces=True)


def parse_list_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``line`` (final CR dropped), ``fields`` (quote-aware, unquoted, empty
    as null) and ``unclosed`` (a quote left open) to a table of lines."""
    line = drop_final_cr(F.col(value))
    return lines.withColumn("line", line).withColumn("fields", csv_fields("line")) \
        .withColumn("unclosed", has_unclosed_quote("line"))


def classify_list_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``outcome`` (blank, header, accepted, rejected), a reject
    ``reason`` and the typed person columns for accepted lines.

    Checks run in order: an open quote, fewer than 25 fields, then numbers
    (fields 0, 1 and 4 integers, field 24 a decimal; spaces around allowed).
    """
    parsed = parse_list_lines(lines)
    f = F.col("fields")
    numbers_ok = F.lit(True)
    for name, (pos, typ) in LIST_FIELDS.items():
        if typ == "string":
            continue
        text = field(f, pos)
        typed = _typed(text, typ)
        numbers_ok = numbers_ok & (text.isNull() | typed.isNotNull())
    reason = (F.when(F.col("unclosed"), F.lit(REASON_UNCLOSED))
              .when(F.size(f) < MIN_FIELDS, F.lit(REASON_SHORT))
              .when(~numbers_ok, F.lit(REASON_BAD_NUMBER)))
    outcome = (F.when(F.col("line") == "", F.lit("blank"))
               .when(field(f, 1).eqNullSafe(HEADER_WORTH), F.lit("header"))
               .when(reason.isNull(), F.lit("accepted"))
               .otherwise(F.lit("rejected")))
    typed_cols = [F.when(outcome == "accepted", _typed(field(f, pos), typ)).alias(name)
                  for name, (pos, typ) in LIST_FIELDS.items()]
    return parsed.select("file_name", "line_no", "value", outcome.alias("outcome"),
                         F.when(outcome == "rejected", reason).alias("reason"), *typed_cols)

