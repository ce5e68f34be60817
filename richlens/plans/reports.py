"""Report jobs: summaries of the raw list files and of biography notes written
as ``key<TAB>value`` text reports, two-stage jobs that save a first report and
read it back, and restarts of the second stage from reports saved earlier.

Every job writes to a new folder (by default under the session's shared work
folder) and fails if the folder exists.  Each returns the report it wrote,
read back from all its part files, as key and value columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from richlens.functions.csv import field
from richlens.functions.numbers import age_band, parse_decimal, parse_integer
from richlens.functions.text import drop_final_cr
from richlens.operators.aggregates import count_by, group_valid, regroup_counts, sum_by, top_label, truncated_mean
from richlens.operators.cleaning import fill_default
from richlens.operators.windows import percent_of, sort_by_key, with_parallel_row_index
from richlens.plans import raw_lines, text
from richlens.session import new_output_dir
from richlens.sources.lines import parse_list_lines, read_numbered_lines
from richlens.sources.reports import (parse_saved_counts, parse_saved_sector_summary, parse_saved_shares, read_counts,
                                      read_key_value_report, read_sector_summary, run_of)
from richlens.sources.sinks import (format_country_report, format_sector_share_report,
                                    format_sector_summary_report, stored, write_key_value, write_table)
from richlens.sources.tables import BIO_NOTES, REPORT_LINES, RICH_LIST_LINES, read_table

RESUME_COLUMNS = ["run", "idx", "category", "pct", "n", "total_worth", "avg_worth", "top_person"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RICH_LIST_LINES)


def csv_records(lines: DataFrame) -> DataFrame:
    """Non-blank raw lines with their quote-aware fields (quotes removed, empty as null)."""
    return parse_list_lines(lines).where(F.col("line") != "")


def _write_and_read(spark: SparkSession, report: DataFrame, out: str, order: list[Column] | None = None) -> DataFrame:
    write_key_value(report, out, order=order)
    return read_key_value_report(spark, out)


# ---------------------------------------------------------------- word counts


def word_count_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts every word in the biography notes and writes a word, tab, count report."""
    counts = text.word_count_of(read_table(spark, tables_dir, BIO_NOTES))
    out = out_dir or new_output_dir(spark, "word_count_report")
    return _write_and_read(spark, counts.select(F.col("word").alias("key"), F.col("n").alias("value")), out)


WORD_COUNT_REPORT_SQL = f"SELECT word AS key, CAST(n AS VARCHAR) AS value FROM ({text.WORD_COUNT_SQL})"


# ---------------------------------------------------------------- ages


def _ages(lines: DataFrame) -> DataFrame:
    """Data lines with their age field: text, and integer (null when not numeric)."""
    records = csv_records(lines)
    age_text = field(F.col("fields"), 4)
    rows = records.select("file_name", "line_no", "value", age_text.alias("age_text"))
    return rows.withColumn("age", parse_integer("age_text", to="int", spaces=True))


def age_counts_from_lines(lines: DataFrame) -> DataFrame:
    """Lines per integer age (``07`` is 7) from quote-aware CSV lines; header lines
    (``age`` in the age field) and lines without a numeric age are skipped."""
    ages = _ages(lines)
    valid = ~F.col("age_text").eqNullSafe("age") & F.col("age").isNotNull()
    return group_valid(ages, F.col("age"), valid, "age", F.count(F.lit(1)).alias("n"))


def age_count_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts people per exact age from the raw CSV files and writes an age, tab, count report.

    Each line is parsed once and staged under ``lines`` by outcome: counted
    lines keep only their age, lines whose age is present but not a number
    keep file_name, line_no and value as rejects (``age_report_rejects``),
    headers and lines without an age are skipped.  The report is counted from
    the staged ages.
    """
    out = out_dir or new_output_dir(spark, "age_count_report")
    ages = _ages(_lines(spark, tables_dir))
    outcome = (F.when(F.col("age_text").isNull() | (F.col("age_text") == "age"), F.lit("skipped"))
               .when(F.col("age").isNotNull(), F.lit("counted"))
               .otherwise(F.lit("rejected")))
    rejected = outcome == "rejected"
    staged = ages.select(outcome.alias("outcome"), F.col("age"),
                         *[F.when(rejected, F.col(c)).alias(c) for c in ("file_name", "line_no", "value")])
    staged.write.partitionBy("outcome").parquet(f"{out}/lines")
    counted = spark.read.parquet(f"{out}/lines").where(F.col("outcome") == "counted")
    counts = counted.groupBy("age").agg(F.count(F.lit(1)).alias("n"))
    return _write_and_read(spark, counts.select(F.col("age").alias("key"), F.col("n").alias("value")), f"{out}/report")


def age_report_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines of an age count report run whose age was present but not a number."""
    staged = spark.read.parquet(f"{out_dir}/lines")
    return staged.where(F.col("outcome") == "rejected").select("file_name", "line_no", "value")


def age_team_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Legacy strict age count written as a report ordered by key text (``101``
    before ``18``), from its first part file to its last."""
    counts = raw_lines.age_counts_strict_of(_lines(spark, tables_dir))
    out = out_dir or new_output_dir(spark, "age_team_report")
    report = sort_by_key(counts.select(F.col("age").alias("key"), F.col("n").alias("value")), "key")
    return _write_and_read(spark, report, out)


AGE_TEAM_REPORT_SQL = f"SELECT age AS key, CAST(n AS VARCHAR) AS value FROM ({raw_lines.AGE_COUNTS_STRICT_SQL})"


def band_counts(counts: DataFrame) -> DataFrame:
    """Adds per-age counts (key, n) up into ten-year bands."""
    return regroup_counts(counts.select(age_band("key").alias("age_band"), "n"), "age_band")


def age_band_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two stages: per-age counts saved as a report, then read back (every part
    file) and added up into ten-year bands, written as a second report."""
    out = out_dir or new_output_dir(spark, "age_band_report")
    counts = age_counts_from_lines(_lines(spark, tables_dir))
    write_key_value(counts, f"{out}/ages", key="age", value="n")
    bands = band_counts(read_counts(spark, f"{out}/ages"))
    return _write_and_read(spark, bands.select(F.col("age_band").alias("key"), F.col("n").alias("value")), f"{out}/bands")


# ---------------------------------------------------------------- sectors and countries


def category_count_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts people per sector text from the raw CSV files and writes a sector, tab, count report."""
    records = csv_records(_lines(spark, tables_dir))
    category = field(F.col("fields"), 2)
    valid = category.isNotNull() & (category != "category")
    counts = group_valid(records, category, valid, "key", F.count(F.lit(1)).alias("value"))
    out = out_dir or new_output_dir(spark, "category_count_report")
    return _write_and_read(spark, counts, out)


def country_summary_from_lines(lines: DataFrame) -> DataFrame:
    """Per country text: CPI of its first line by (file_name, line_no) (0.0 when
    missing), total of parsable worths (0 if none) and line count."""
    records = csv_records(lines)
    f = F.col("fields")
    country = field(f, 5)
    rows = records.select(
        country.alias("country"),
        parse_integer(field(f, 1), spaces=True).alias("final_worth"),
        parse_decimal(field(f, 24), spaces=True).alias("cpi_country"),
        "file_name", "line_no")
    valid = F.col("country").isNotNull() & (F.col("country") != "country")
    first = F.min(F.struct("file_name", "line_no", F.coalesce("cpi_country", F.lit(0.0)).alias("cpi")))
    agg = group_valid(rows, F.col("country"), valid, "country",
                      first["cpi"].alias("cpi"),
                      F.coalesce(F.sum("final_worth"), F.lit(0)).cast("bigint").alias("total_worth"),
                      F.count(F.lit(1)).alias("n"))
    return agg.select("country", "cpi", "total_worth", "n")


def country_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per country in the raw list files: price index, total worth and head count as a text report."""
    summary = country_summary_from_lines(_lines(spark, tables_dir))
    out = out_dir or new_output_dir(spark, "country_report")
    return _write_and_read(spark, format_country_report(summary), out)


def sector_summary_from_lines(lines: DataFrame) -> DataFrame:
    """Per sector text of the raw lines: n, total, truncated mean and richest name.

    Header lines (``finalWorth``, ``category`` or ``personName`` in their
    field) are skipped, as are lines without a parsable worth, a sector or a name.
    """
    records = csv_records(lines)
    f = F.col("fields")
    worth, category, name = field(f, 1), field(f, 2), field(f, 3)
    header = worth.eqNullSafe("finalWorth") | category.eqNullSafe("category") | name.eqNullSafe("personName")
    rows = records.select(header.alias("header"), parse_integer(worth, spaces=True).alias("final_worth"),
                          category.alias("category"), name.alias("person_name"))
    valid = ~F.col("header") & F.col("final_worth").isNotNull() & F.col("category").isNotNull() \
        & F.col("person_name").isNotNull()
    agg = group_valid(rows, F.col("category"), valid, "category",
                      F.count(F.lit(1)).alias("n"),
                      F.sum("final_worth").cast("bigint").alias("total_worth"),
                      top_label("person_name", "final_worth").alias("top_person"))
    return agg.select("category", "n", "total_worth", truncated_mean("total_worth", "n").alias("avg_worth"), "top_person")


def sector_summary_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per sector in the raw list files, written in the legacy summary text format."""
    summary = sector_summary_from_lines(_lines(spark, tables_dir))
    out = out_dir or new_output_dir(spark, "sector_summary_report")
    return _write_and_read(spark, format_sector_summary_report(summary), out)


def shares_of_summary(summary: DataFrame, group: list[str] | None = None, tie: list[Column] | None = None) -> DataFrame:
    """Each summary row's percentage of its group's total worth and a 0-based
    index by category descending.  Summaries hold one row per sector, so the
    windows stay small; with ``group`` each group (a saved run) is its own window."""
    keys = group or []
    whole = Window.partitionBy(*keys)
    ordered = Window.partitionBy(*keys).orderBy(F.col("category").desc(), *(tie or []))
    return summary.withColumn("pct", percent_of(F.col("total_worth"), F.sum("total_worth").over(whole))) \
        .withColumn("idx", (F.row_number().over(ordered) - 1).cast("int"))


def sector_share_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two stages: the sector summary saved as text, read back from every part
    file, then each sector's share of the total with an index, written as one
    ordered report."""
    out = out_dir or new_output_dir(spark, "sector_share_report")
    summary = sector_summary_from_lines(_lines(spark, tables_dir))
    write_key_value(format_sector_summary_report(summary), f"{out}/summary")
    # Sectors whose names decode to the same text keep a fixed order.
    tie = [F.col("n").desc(), F.col("total_worth").desc(), F.col("top_person")]
    shares = shares_of_summary(read_sector_summary(spark, f"{out}/summary"), tie=tie)
    report = format_sector_share_report(shares)
    return _write_and_read(spark, report, f"{out}/shares", order=[F.col("_idx")])


# ---------------------------------------------------------------- resuming from saved reports


def _saved(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    return read_table(spark, tables_dir, REPORT_LINES).where(F.col("folder") == folder)


def read_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved age-count reports of earlier runs as typed key and count rows."""
    rows = parse_saved_counts(_saved(spark, tables_dir, "age_counts"))
    return rows.select("file_name", "line_no", "key", "n")


def read_saved_sector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved sector summary reports of earlier runs as typed summary rows."""
    rows = parse_saved_sector_summary(_saved(spark, tables_dir, "sector_summary"))
    return rows.select("file_name", "line_no", "category", "n", "total_worth", "avg_worth", "top_person")


def sector_share_resume_of(saved: DataFrame) -> DataFrame:
    """Share stage per saved run (all its part files together) from saved summary
    lines; a sector without a richest person has an empty name."""
    rows = parse_saved_sector_summary(saved, allow_empty_name=True).withColumn("run", run_of("file_name"))
    rows = fill_default(rows, "top_person", "")
    shares = shares_of_summary(rows, group=["run"], tie=[F.col("file_name"), F.col("line_no")])
    return shares.select(*RESUME_COLUMNS)


def _write_sector_shares(saved: DataFrame, out_dir: str | None) -> DataFrame:
    shares = stored(sector_share_resume_of(saved), "sector_shares")
    out = out_dir or new_output_dir(saved.sparkSession, "sector_share_resume")
    write_key_value(format_sector_share_report(shares, keep=["run"]), out, group="run")
    return shares


def sector_share_resume(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restarts the share stage from sector summaries saved by earlier runs,
    without rereading the list, and writes one share report per run."""
    return _write_sector_shares(_saved(spark, tables_dir, "sector_summary"), out_dir)


def sector_share_resume_from_folder(spark: SparkSession, saved_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restarts the share stage from a folder of saved sector summary reports;
    each folder with part files is one run."""
    return _write_sector_shares(read_numbered_lines(spark, saved_dir), out_dir)


def age_band_resume_of(saved: DataFrame) -> DataFrame:
    """Per saved run (all its part files) and band: the sum of the saved counts."""
    rows = parse_saved_counts(saved).withColumn("run", run_of("file_name"))
    return sum_by(rows.select("run", age_band("key").alias("age_band"), "n"), ["run", "age_band"], "n", "n")


def _write_age_bands(saved: DataFrame, out_dir: str | None) -> DataFrame:
    bands = stored(age_band_resume_of(saved), "age_bands")
    out = out_dir or new_output_dir(saved.sparkSession, "age_band_resume")
    write_key_value(bands, out, key="age_band", value="n", group="run")
    return bands


def age_band_resume(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restarts the band stage from age counts saved by earlier runs and writes
    one band report per run."""
    return _write_age_bands(_saved(spark, tables_dir, "age_counts"), out_dir)


def age_band_resume_from_folder(spark: SparkSession, saved_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restarts the band stage from a folder of saved age count reports; each
    folder with part files is one run."""
    return _write_age_bands(read_numbered_lines(spark, saved_dir), out_dir)


def saved_sector_history_of(saved: DataFrame) -> DataFrame:
    """Each sector's share of total worth per saved run, with its share in the run just before.

    Runs follow each other by folder path; repeated lines add up.  A sector that
    the run just before does not have gets no previous share.
    """
    rows = parse_saved_sector_summary(saved, allow_empty_name=True).withColumn("run", run_of("file_name"))
    totals = sum_by(rows, ["run", "category"], "total_worth", "total_worth")
    whole = F.sum("total_worth").over(Window.partitionBy("run"))
    shares = stored(totals.withColumn("pct", percent_of(F.col("total_worth"), whole)), "run_shares")
    runs = with_parallel_row_index(shares.select("run").distinct(), [F.col("run").asc()])
    placed = shares.join(runs, "run")
    before = placed.select((F.col("idx") + 1).alias("idx"), "category", F.col("pct").alias("prev_pct"))
    return placed.join(before, ["idx", "category"], "left").select("run", "category", "total_worth", "pct", "prev_pct")


def saved_sector_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each sector's share of total worth moved from one saved run to the next."""
    return saved_sector_history_of(_saved(spark, tables_dir, "sector_summary"))


def saved_sector_history_from_folder(spark: SparkSession, saved_dir: str) -> DataFrame:
    """The same history from a folder of saved sector summary reports, one folder per run."""
    return saved_sector_history_of(read_numbered_lines(spark, saved_dir))


# ---------------------------------------------------------------- checking saved share reports


def audit_share_reports_of(saved: DataFrame) -> DataFrame:
    """The lines of saved sector share reports with the first problem each has: ``unreadable``,
    ``repeated`` (an earlier line of the run has its index), ``wrong_mean`` or ``wrong_share``.

    Shares are checked against the sum of the run's readable lines, repeated ones left out.
    """
    place = F.struct("file_name", "line_no")
    lines = stored(parse_saved_shares(saved.where(drop_final_cr("value").rlike(r"\S"))).withColumn("run", run_of("file_name")), "share_lines")
    firsts = lines.where("idx IS NOT NULL").groupBy("run", "idx").agg(F.min(place).alias("first"))
    placed = stored(lines.join(firsts, ["run", "idx"], "left").withColumn("repeated", place > F.col("first")), "placed_share_lines")
    totals = placed.where("NOT repeated").groupBy("run").agg(F.sum(F.col("total_worth").cast("double")).alias("whole"))
    share = F.when(F.col("whole") != 0, F.col("total_worth").cast("double") * 100 / F.col("whole"))
    problem = F.when(F.col("idx").isNull(), "unreadable").when(F.col("repeated"), "repeated") \
        .when(F.col("avg_worth") != truncated_mean("total_worth", "n"), "wrong_mean") \
        .when(F.abs(F.col("pct") - share) > F.abs(share) * 1e-9, "wrong_share")
    return placed.join(totals, "run", "left").select("file_name", "line_no", "value", problem.alias("problem")).where("problem IS NOT NULL")


def audit_share_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of saved sector share reports that are unreadable, repeated or whose figures don't fit."""
    return audit_share_reports_of(_saved(spark, tables_dir, "sector_share"))


AUDIT_SHARE_REPORTS_SQL = r"""
WITH l AS (SELECT file_name, line_no, value, regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS run,
                  regexp_extract(regexp_replace(value, '\r$', ''), '(?s)^([+-]?\d+)\t.*?   ([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)%   ([+-]?\d+)   ([+-]?\d+)   ([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)   .*$',
                                 ['idx', 'pct', 'n', 'total', 'mean']) AS f
           FROM report_lines WHERE folder = 'sector_share' AND regexp_matches(value, '\S')),
t AS (SELECT * EXCLUDE f, TRY_CAST(f.idx AS BIGINT) AS idx, TRY_CAST(f.pct AS DOUBLE) AS pct, TRY_CAST(f.n AS BIGINT) AS n,
             TRY_CAST(f.total AS BIGINT) AS total, TRY_CAST(f.mean AS DOUBLE) AS mean FROM l),
r AS (SELECT *, coalesce(idx IS NOT NULL AND n > 0 AND total IS NOT NULL, false) AS readable FROM t),
p AS (SELECT *, readable AND row_number() OVER (PARTITION BY run, readable, idx ORDER BY file_name, line_no) > 1 AS again FROM r),
w AS (SELECT *, sum(total) FILTER (WHERE readable AND NOT again) OVER (PARTITION BY run) AS whole FROM p),
x AS (SELECT file_name, line_no, value, CASE WHEN NOT readable THEN 'unreadable' WHEN again THEN 'repeated'
             WHEN mean <> trunc(total::DOUBLE / n) THEN 'wrong_mean'
             WHEN whole <> 0 AND abs(pct - total::DOUBLE * 100 / whole) > 1e-9 * abs(total::DOUBLE * 100 / whole) THEN 'wrong_share' END AS problem FROM w)
SELECT * FROM x WHERE problem IS NOT NULL
"""


# ---------------------------------------------------------------- all reports in one run


def _staged_list_files(spark: SparkSession, list_dir: str, out: str, on_bad_number: str) -> DataFrame:
    """The data lines of the files, parsed once and written with their typed fields;
    only lines with a malformed number keep their text."""
    f = F.col("fields")
    numbers = {"age": (4, "int"), "final_worth": (1, "bigint"), "cpi_country": (24, "double")}
    typed = {name: parse_decimal(field(f, i), spaces=True) if t == "double" else parse_integer(field(f, i), to=t, spaces=True)
             for name, (i, t) in numbers.items()}
    malformed = F.lit(False)
    for name, (i, _) in numbers.items():
        malformed = malformed | (F.coalesce(F.trim(field(f, i)), F.lit("")) != "") & typed[name].isNull()
    place = F.concat_ws(":", "file_name", "line_no")
    reject = F.col("value") if on_bad_number == "null" else F.raise_error(F.concat(F.lit("malformed number in "), place)).cast("string")
    data = (F.col("line") != "") & ~field(f, 1).eqNullSafe("finalWorth")
    lines = parse_list_lines(read_numbered_lines(spark, list_dir)).select(
        data.alias("data"), "file_name", "line_no", field(f, 2).alias("category"), field(f, 5).alias("country"),
        *[c.alias(name) for name, c in typed.items()], F.when(data & malformed, reject).alias("rejected"))
    write_table(lines, f"{out}/lines")
    return spark.read.parquet(f"{out}/lines").where("data")


def all_reports_from_files(spark: SparkSession, list_dir: str, out_dir: str | None = None,
                           on_bad_number: str = "null") -> DataFrame:
    """Reads a folder of CSV list files and writes the age band, sector and country
    reports, each to its own folder; returns them as (report, key, value).

    The files are parsed once for all reports.  A malformed number is null and
    its line is listed by :func:`file_report_rejects`; with
    ``on_bad_number="fail"`` it fails the job and names the line.
    """
    if on_bad_number not in ("null", "fail"):
        raise ValueError(f"on_bad_number must be 'null' or 'fail', not {on_bad_number!r}")
    out = out_dir or new_output_dir(spark, "list_reports")
    rows = _staged_list_files(spark, list_dir, out, on_bad_number)
    first = F.min(F.struct("file_name", "line_no", F.coalesce("cpi_country", F.lit(0.0)).alias("cpi")))
    countries = rows.where(F.col("country").isNotNull()).groupBy("country").agg(
        first["cpi"].alias("cpi"), F.coalesce(F.sum("final_worth"), F.lit(0)).cast("bigint").alias("total_worth"),
        F.count(F.lit(1)).alias("n"))
    made = {
        "age_band": count_by(rows.where(F.col("age").isNotNull()).select(age_band("age").alias("key")), "key", "value"),
        "category": count_by(rows.where(F.col("category").isNotNull()).select(F.col("category").alias("key")), "key", "value"),
        "country": format_country_report(countries),
    }
    written = [_write_and_read(spark, report, f"{out}/{name}").select(F.lit(name).alias("report"), "key", "value")
               for name, report in made.items()]
    return written[0].unionByName(written[1]).unionByName(written[2])


def file_report_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines with a malformed number that a run of :func:`all_reports_from_files` met."""
    lines = spark.read.parquet(f"{out_dir}/lines").where(F.col("rejected").isNotNull())
    return lines.select("file_name", "line_no", F.col("rejected").alias("value"))


SAVED_FIELDS_SQL = """
SELECT folder, file_name, line_no,
       regexp_replace(file_name, '/[^/]*$', '') AS run,
       CASE WHEN v = '' THEN [''] ELSE regexp_split_to_array(v, '\\s+') END AS f
FROM (SELECT *, regexp_replace(regexp_replace(value, '\\r$', ''), '\\s+$', '') AS v FROM report_lines)
"""

READ_SAVED_COUNTS_SQL = f"""
SELECT file_name, line_no, TRY_CAST(f[1] AS INTEGER) AS key, TRY_CAST(f[2] AS BIGINT) AS n
FROM ({SAVED_FIELDS_SQL}) WHERE folder = 'age_counts' AND len(f) = 2
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""

SAVED_SECTORS_SQL = f"""
SELECT len(f) AS fields, file_name, line_no, replace(f[1], '_', ' ') AS category, TRY_CAST(f[3] AS BIGINT) AS n,
       TRY_CAST(f[4] AS BIGINT) AS total_worth, CAST(f[5] AS DOUBLE) AS avg_worth, replace(coalesce(f[6], ''), '_', ' ') AS top_person
FROM ({SAVED_FIELDS_SQL}) WHERE folder = 'sector_summary' AND len(f) IN (5, 6)
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
  AND regexp_full_match(f[5], '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
"""

READ_SAVED_SECTOR_SUMMARY_SQL = f"SELECT * EXCLUDE (fields) FROM ({SAVED_SECTORS_SQL}) WHERE fields = 6"

AGE_BAND_RESUME_SQL = f"""
WITH c AS (SELECT regexp_replace(file_name, '/[^/]*$', '') AS run, key, n FROM ({READ_SAVED_COUNTS_SQL}))
SELECT run, CASE WHEN key BETWEEN 15 AND 104
                 THEN CAST(15 + 10 * ((key - 15) // 10) AS VARCHAR) || '-' || CAST(24 + 10 * ((key - 15) // 10) AS VARCHAR)
                 ELSE 'Unknown' END AS age_band, sum(n)::BIGINT AS n
FROM c GROUP BY 1, 2
"""

SECTOR_SHARE_RESUME_SQL = f"""
WITH s AS (SELECT regexp_replace(file_name, '/[^/]*$', '') AS run, * FROM ({SAVED_SECTORS_SQL}))
SELECT run,
       (row_number() OVER (PARTITION BY run ORDER BY category DESC, file_name, line_no) - 1)::INTEGER AS idx,
       category,
       CASE WHEN sum(total_worth) OVER (PARTITION BY run) <> 0
            THEN total_worth::DOUBLE * 100 / (sum(total_worth) OVER (PARTITION BY run))::DOUBLE END AS pct,
       n, total_worth, avg_worth, top_person
FROM s
"""


CATEGORY_COUNT_REPORT_SQL = f"""
SELECT f[3] AS key, CAST(count(*) AS VARCHAR) AS value FROM ({raw_lines.PARSED_LINES_SQL})
WHERE f[3] IS NOT NULL AND f[3] <> 'category' GROUP BY f[3]
"""

COUNTRY_REPORT_SQL = f"""
WITH r AS (SELECT file_name, line_no, f[6] AS country,
                  CASE WHEN regexp_full_match(f[2], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS worth,
                  CASE WHEN regexp_full_match(f[25], ' *[+-]?[0-9]+(\\.[0-9]+)? *') THEN TRY_CAST(trim(f[25]) AS DOUBLE) END AS cpi
           FROM ({raw_lines.PARSED_LINES_SQL}) WHERE f[6] IS NOT NULL AND f[6] <> 'country')
SELECT country AS key,
       CAST(arg_min(coalesce(cpi, 0.0), (file_name, line_no)) AS VARCHAR) || ' ' ||
       CAST(coalesce(sum(worth), 0) AS VARCHAR) || ' ' || CAST(count(*) AS VARCHAR) AS value
FROM r GROUP BY country
"""

_AGES_SQL = f"""
SELECT CASE WHEN regexp_full_match(f[5], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[5]) AS INTEGER) END AS age
FROM ({raw_lines.PARSED_LINES_SQL}) WHERE f[5] IS DISTINCT FROM 'age'
"""

AGE_COUNT_REPORT_SQL = f"""
SELECT CAST(age AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS value FROM ({_AGES_SQL}) WHERE age IS NOT NULL GROUP BY age
"""

AGE_BAND_REPORT_SQL = f"""
SELECT CASE WHEN age BETWEEN 15 AND 104
            THEN CAST(15 + 10 * ((age - 15) // 10) AS VARCHAR) || '-' || CAST(24 + 10 * ((age - 15) // 10) AS VARCHAR)
            ELSE 'Unknown' END AS key, CAST(count(*) AS VARCHAR) AS value
FROM ({_AGES_SQL}) WHERE age IS NOT NULL GROUP BY 1
"""

SECTOR_SUMMARY_REPORT_SQL = f"""
WITH r AS (SELECT f[3] AS category, f[4] AS person_name,
                  CASE WHEN regexp_full_match(f[2], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS worth
           FROM ({raw_lines.PARSED_LINES_SQL})
           WHERE f[2] IS DISTINCT FROM 'finalWorth' AND f[3] IS DISTINCT FROM 'category' AND f[4] IS DISTINCT FROM 'personName'),
s AS (SELECT category, count(*) AS n, sum(worth)::BIGINT AS total,
             arg_min(person_name, (-worth, person_name)) FILTER (WHERE worth > 0) AS top
      FROM r WHERE worth IS NOT NULL AND category IS NOT NULL AND person_name IS NOT NULL GROUP BY category)
SELECT regexp_replace(category, '[ \\t\\n\\x0B\\f\\r]', '_', 'g') AS key,
       '   0.0%   ' || CAST(n AS VARCHAR) || '   ' || CAST(total AS VARCHAR) || '   '
       || CAST(CAST(total // n AS DOUBLE) AS VARCHAR) || '   '
       || coalesce(regexp_replace(top, '[ \\t\\n\\x0B\\f\\r]', '_', 'g'), '') AS value
FROM s
"""

SECTOR_SHARE_REPORT_SQL = f"""
WITH s AS ({SECTOR_SUMMARY_REPORT_SQL}),
d AS (SELECT replace(key, '_', ' ') AS category, string_split(value, '   ') AS v FROM s),
t AS (SELECT category, CAST(v[3] AS BIGINT) AS n, CAST(v[4] AS BIGINT) AS total, v[5] AS mean,
             replace(v[6], '_', ' ') AS top FROM d),
r AS (SELECT *, row_number() OVER (ORDER BY category DESC) - 1 AS idx,
             CASE WHEN sum(total) OVER () <> 0 THEN total::DOUBLE * 100 / (sum(total) OVER ())::DOUBLE END AS pct FROM t)
SELECT CAST(idx AS VARCHAR) AS key,
       category || '   ' || coalesce(CAST(pct AS VARCHAR) || '%', '') || '   ' || CAST(n AS VARCHAR) || '   '
       || CAST(total AS VARCHAR) || '   ' || mean || '   ' || top AS value
FROM r
"""

SAVED_SECTOR_HISTORY_SQL = f"""
WITH t AS (SELECT regexp_replace(file_name, '/[^/]*$', '') AS run, category, sum(total_worth)::BIGINT AS total_worth
           FROM ({SAVED_SECTORS_SQL}) GROUP BY 1, 2),
s AS (SELECT *, CASE WHEN sum(total_worth) OVER (PARTITION BY run) <> 0
                     THEN total_worth::DOUBLE * 100 / (sum(total_worth) OVER (PARTITION BY run))::DOUBLE END AS pct,
             dense_rank() OVER (ORDER BY run) AS i FROM t)
SELECT s.run, s.category, s.total_worth, s.pct, b.pct AS prev_pct
FROM s LEFT JOIN s b ON b.i = s.i - 1 AND b.category = s.category
"""

ALL_REPORTS_SQL = f"""
WITH r AS (SELECT file_name, line_no, f[3] AS category, f[6] AS country,
                  CASE WHEN regexp_full_match(f[2], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS worth,
                  CASE WHEN regexp_full_match(f[5], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[5]) AS INTEGER) END AS age,
                  CASE WHEN regexp_full_match(f[25], ' *[+-]?[0-9]+(\\.[0-9]+)? *') THEN TRY_CAST(trim(f[25]) AS DOUBLE) END AS cpi
           FROM ({raw_lines.PARSED_LINES_SQL}) WHERE f[2] IS DISTINCT FROM 'finalWorth')
SELECT 'age_band' AS report, CASE WHEN age BETWEEN 15 AND 104
            THEN CAST(15 + 10 * ((age - 15) // 10) AS VARCHAR) || '-' || CAST(24 + 10 * ((age - 15) // 10) AS VARCHAR)
            ELSE 'Unknown' END AS key, CAST(count(*) AS VARCHAR) AS value
FROM r WHERE age IS NOT NULL GROUP BY 2
UNION ALL SELECT 'category', category, CAST(count(*) AS VARCHAR) FROM r WHERE category IS NOT NULL GROUP BY 2
UNION ALL SELECT 'country', country, CAST(arg_min(coalesce(cpi, 0.0), (file_name, line_no)) AS VARCHAR) || ' ' ||
       CAST(coalesce(sum(worth), 0) AS VARCHAR) || ' ' || CAST(count(*) AS VARCHAR)
FROM r WHERE country IS NOT NULL GROUP BY 2
"""
