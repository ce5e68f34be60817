"""Jobs over the raw CSV list lines: legacy cleaning and splitting, the strict
age count, and ingestion into a typed people table with a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from richlens.functions.csv import plain_fields
from richlens.functions.text import drop_final_cr
from richlens.functions.text import strip_quoted_commas as without_quoted_commas
from richlens.operators.aggregates import group_valid
from richlens.operators.cleaning import all_digits, select_positions
from richlens.session import new_output_dir
from richlens.sources.lines import LIST_FIELDS, classify_list_lines
from richlens.sources.tables import RICH_LIST_LINES, read_table

PEOPLE_COLUMNS = ["file_name", "line_no", *LIST_FIELDS]
REJECT_COLUMNS = ["file_name", "line_no", "value", "reason"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RICH_LIST_LINES)


def strip_quoted_commas_of(lines: DataFrame) -> DataFrame:
    """Each line with the commas inside double-quoted spans deleted (quotes kept)."""
    return lines.select("file_name", "line_no", without_quoted_commas("value").alias("cleaned"))


def strip_quoted_commas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy line cleaning of every raw CSV line."""
    return strip_quoted_commas_of(_lines(spark, tables_dir))


def split_fields_of(lines: DataFrame) -> DataFrame:
    """Each line (final CR dropped) split at every comma, trailing empty fields dropped."""
    return lines.select("file_name", "line_no", plain_fields(drop_final_cr(F.col("value"))).alias("fields"))


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy plain field split of each raw CSV line."""
    return split_fields_of(_lines(spark, tables_dir))


SPLIT_FIELDS_SQL = """
SELECT file_name, line_no,
       string_split(regexp_replace(regexp_replace(value, '\\r$', ''), ',+$', ''), ',') AS fields
FROM rich_list_lines
"""


def strict_age_texts(lines: DataFrame) -> DataFrame:
    """Field 4 of a plain comma split, and whether it is wholly ASCII digits."""
    split = lines.select(plain_fields(drop_final_cr(F.col("value"))).alias("fields"))
    return select_positions(split, {"age": 4}).withColumn("digits", all_digits("age"))


def age_counts_strict_of(lines: DataFrame) -> DataFrame:
    """Lines per all-digit age text (``07`` and ``7`` are different)."""
    ages = strict_age_texts(lines)
    return group_valid(ages, F.col("age"), F.col("digits"), "age", F.count(F.lit(1)).alias("n"))


def age_counts_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy count per age text from raw CSV lines split plainly on commas."""
    return age_counts_strict_of(_lines(spark, tables_dir))


AGE_COUNTS_STRICT_SQL = """
WITH f AS (SELECT string_split(regexp_replace(regexp_replace(value, '\\r$', ''), ',+$', ''), ',') AS s FROM rich_list_lines)
SELECT s[5] AS age, count(*)::BIGINT AS n FROM f
WHERE len(s) >= 5 AND regexp_full_match(s[5], '[0-9]+') GROUP BY 1
"""


def ingest_list_lines(lines: DataFrame, out_dir: str) -> str:
    """Classifies every line and writes one Parquet table partitioned by outcome.

    One pass over the input writes the typed people rows
    (``outcome=accepted``), the quarantine (``outcome=rejected``) and the
    skipped blank and header lines; only rejects keep their raw text.  Readers pick a partition, so the parse is
    never repeated to filter rows.  Returns ``out_dir``.
    """
    kept = F.when(F.col("outcome") == "rejected", F.col("value"))
    classify_list_lines(lines).withColumn("value", kept).write.partitionBy("outcome").parquet(out_dir)
    return out_dir


def accepted_rows(spark: SparkSession, ingested: str) -> DataFrame:
    """The typed people rows of an ingested folder."""
    return spark.read.parquet(ingested).where(F.col("outcome") == "accepted").select(*PEOPLE_COLUMNS)


def rejected_rows(spark: SparkSession, ingested: str) -> DataFrame:
    """The quarantined lines of an ingested folder, with their reasons."""
    return spark.read.parquet(ingested).where(F.col("outcome") == "rejected").select(*REJECT_COLUMNS)


def ingest_rich_list_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parses the raw CSV list lines into a typed people table and a quarantine; returns the people."""
    out = out_dir or new_output_dir(spark, "ingest_rich_list_csv")
    return accepted_rows(spark, ingest_list_lines(_lines(spark, tables_dir), out))


def rejected_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine of raw list lines that cannot be parsed, with the reason for each."""
    out = out_dir or new_output_dir(spark, "rejected_lines")
    lines = classify_list_lines(_lines(spark, tables_dir))
    shown = [F.when(F.col("outcome") == "rejected", F.col(c)).alias(c) for c in REJECT_COLUMNS]
    lines.select("outcome", *shown).write.partitionBy("outcome").parquet(out)
    return rejected_rows(spark, out)


# The raw lines parsed in DuckDB SQL: final CR dropped, fields split at commas
# outside double quotes (a field is a run of characters other than comma and
# quote, or quoted spans, an unclosed one running to the line end), enclosing
# quotes removed, doubled quotes made one, empty fields null.
_FIELD = '(?:^|,)((?:[^,"]|"[^"]*(?:"|$))*)'
_UNQUOTE = """NULLIF(CASE WHEN x LIKE '"%' THEN replace(CASE WHEN length(x) >= 2 AND x LIKE '%"'
                    AND (length(x) - length(replace(x, '"', ''))) % 2 = 0 THEN x[2:length(x) - 1] ELSE x[2:] END, '""', '"')
               ELSE x END, '')"""
PARSED_LINES_SQL = f"""
SELECT file_name, line_no, value, line,
       list_transform(regexp_extract_all(line, '{_FIELD}', 1), lambda x: {_UNQUOTE}) AS f,
       (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS open
FROM (SELECT *, regexp_replace(value, '\\r$', '') AS line FROM rich_list_lines)
WHERE line <> ''
"""

_INT = "regexp_full_match({x}, ' *[+-]?[0-9]+ *')"
_DEC = "regexp_full_match({x}, ' *[+-]?[0-9]+(\\.[0-9]+)? *')"

CLASSIFIED_LINES_SQL = f"""
SELECT *,
       CASE WHEN open THEN 'unclosed_quote' WHEN len(f) < 25 THEN 'short_line'
            WHEN NOT ((f[1] IS NULL OR ({_INT.format(x='f[1]')} AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL))
                  AND (f[2] IS NULL OR ({_INT.format(x='f[2]')} AND TRY_CAST(trim(f[2]) AS BIGINT) IS NOT NULL))
                  AND (f[5] IS NULL OR ({_INT.format(x='f[5]')} AND TRY_CAST(trim(f[5]) AS INTEGER) IS NOT NULL))
                  AND (f[25] IS NULL OR ({_DEC.format(x='f[25]')} AND TRY_CAST(trim(f[25]) AS DOUBLE) IS NOT NULL)))
            THEN 'bad_number' END AS reason
FROM ({PARSED_LINES_SQL})
WHERE f[2] IS DISTINCT FROM 'finalWorth'
"""

INGEST_RICH_LIST_CSV_SQL = f"""
SELECT file_name, line_no, TRY_CAST(trim(f[1]) AS BIGINT) AS person_id, TRY_CAST(trim(f[2]) AS BIGINT) AS final_worth,
       f[3] AS category, f[4] AS person_name, TRY_CAST(trim(f[5]) AS INTEGER) AS age, f[6] AS country,
       TRY_CAST(trim(f[25]) AS DOUBLE) AS cpi_country
FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL
"""

REJECTED_LINES_SQL = f"""
SELECT file_name, line_no, value, reason FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NOT NULL
"""

STRIP_QUOTED_COMMAS_SQL = """
SELECT file_name, line_no,
       array_to_string(list_transform(string_split(value, '"'),
                                      lambda p, i: CASE WHEN i % 2 = 0 THEN replace(p, ',', '') ELSE p END), '"') AS cleaned
FROM rich_list_lines
"""
