"""Jobs that keep the published list current: today's list after corrections and
later worth readings, the changes between a new release and the stored list, and
the sectors' worth month by month.

All of them reduce to one row per person (or per person and month) with
aggregates that combine in every task, and only then join on the person, so a
person with a tenth of all readings costs one row in every join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from richlens.functions.csv import field
from richlens.functions.numbers import parse_integer
from richlens.functions.time import utc_day
from richlens.operators.aggregates import group_valid
from richlens.operators.dedupe import desc_key, first_row_per_key
from richlens.operators.windows import with_parallel_row_index
from richlens.plans.feed import latest_worth_of
from richlens.plans.raw_lines import PARSED_LINES_SQL
from richlens.session import new_output_dir
from richlens.sources.lines import parse_list_lines
from richlens.sources.sinks import stored, write_table
from richlens.sources.tables import LIST_CORRECTIONS, RICH_LIST, RICH_LIST_LINES, WORTH_UPDATES, read_table

PUBLISHED_COLUMNS = ["person_id", "person_name", "category", "country", "final_worth", "worth_as_of"]


# ---------------------------------------------------------------- the current list


def listed_persons_of(people: DataFrame) -> DataFrame:
    """One row per listed person: the latest compiled row, ties to the greatest
    worth (null lowest), then the least sector, name, age and country."""
    order = [*desc_key(F.unix_micros("recorded_at")), *desc_key(F.col("final_worth")),
             *[F.col(c) for c in ("category", "person_name", "age", "country")]]
    needed = people.select("person_id", "person_name", "category", "country", "age", "final_worth", "recorded_at")
    return first_row_per_key(needed, ["person_id"], order) \
        .withColumnRenamed("recorded_at", "worth_as_of").select(*PUBLISHED_COLUMNS)


def latest_corrections_of(corrections: DataFrame) -> DataFrame:
    """Each person's latest correction (changed_at, then change_id): ``op`` in
    lower case without surrounding spaces, and the new values."""
    by = F.struct("changed_at", "change_id").alias("corrected")
    values = F.struct("person_name", "category", "country", "final_worth", F.col("changed_at").alias("worth_as_of"), by)
    latest = F.max(F.struct("changed_at", "change_id", F.lower(F.trim("op")).alias("op"), values.alias("values")))
    return corrections.groupBy("person_id").agg(latest.alias("r")).select("person_id", "r.op", "r.values")


def current_list_of(persons: DataFrame, corrections: DataFrame, feed: DataFrame) -> DataFrame:
    """``persons`` (one row each) after their latest correction and any later reading.

    A delete removes the person, an upsert replaces or adds the person with its
    values, nulls included; then the person's latest reading replaces the worth
    if it was observed after worth_as_of.  Persons only in the feed are not
    added.  ``corrected`` keeps the time and id of the correction that a person's
    values stem from; only later ones apply again, so older corrections and the
    same corrections and feed leave the result as it is.
    """
    stored_columns = [*PUBLISHED_COLUMNS[1:], "corrected"]
    if "corrected" not in persons.columns:
        persons = persons.withColumn("corrected", F.lit(None).cast("struct<changed_at:timestamp,change_id:bigint>"))
    listed = persons.select("person_id", F.struct(*stored_columns).alias("listed"))
    applied = F.coalesce(F.col("values.corrected") <= F.col("listed.corrected"), F.lit(False))
    decided = listed.join(latest_corrections_of(corrections), "person_id", "full_outer") \
        .withColumn("op", F.when(~applied, F.col("op"))).where(F.coalesce(F.col("op") != "delete", F.lit(True)))
    upsert = F.col("op").eqNullSafe("upsert")
    kept = decided.where(upsert | F.col("listed").isNotNull()).select("person_id", *[
        F.when(upsert, F.col(f"values.{c}")).otherwise(F.col(f"listed.{c}")).alias(c) for c in stored_columns])
    latest = latest_worth_of(feed).select("person_id", F.col("final_worth").alias("_worth"), F.col("observed_at").alias("_at"))
    later = F.coalesce(F.col("_at") > F.col("worth_as_of"), F.lit(False))
    return kept.join(latest, "person_id", "left").select(
        "person_id", "person_name", "category", "country",
        F.when(later, F.col("_worth")).otherwise(F.col("final_worth")).alias("final_worth"),
        F.when(later, F.col("_at")).otherwise(F.col("worth_as_of")).alias("worth_as_of"), "corrected")


def publish_current_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         published_list: str | None = None) -> DataFrame:
    """Writes the list as it stands today, ranked by worth, and returns it.

    It starts from the compiled list or, with ``published_list``, from a table
    that an earlier run wrote; that table is only read.  ``position`` counts from
    1 by worth descending (unknown worth last), ties by person_id.
    """
    out = out_dir or new_output_dir(spark, "current_list")
    persons = spark.read.parquet(published_list) if published_list \
        else listed_persons_of(read_table(spark, tables_dir, RICH_LIST))
    current = current_list_of(persons, read_table(spark, tables_dir, LIST_CORRECTIONS),
                              read_table(spark, tables_dir, WORTH_UPDATES))
    # Stored first, because dealing rows by ranges reads its input twice.
    ranked = with_parallel_row_index(stored(current, "unranked_list"), [F.col("final_worth").desc_nulls_last(), F.col("person_id").asc()])
    write_table(ranked.select((F.col("idx") + 1).alias("position"), *PUBLISHED_COLUMNS, "corrected"), out)
    return spark.read.parquet(out).drop("corrected")


PUBLISH_CURRENT_LIST_SQL = """
WITH p AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY recorded_at DESC, final_worth DESC NULLS LAST,
               category NULLS FIRST, person_name NULLS FIRST, age NULLS FIRST, country NULLS FIRST) AS rn FROM rich_list)
           WHERE rn = 1),
c AS (SELECT * FROM (
        SELECT *, lower(trim(op)) AS action,
               row_number() OVER (PARTITION BY person_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM list_corrections)
      WHERE rn = 1),
m AS (SELECT person_id, person_name, category, country, final_worth, recorded_at AS worth_as_of
      FROM p WHERE person_id NOT IN (SELECT person_id FROM c)
      UNION ALL
      SELECT person_id, person_name, category, country, final_worth, changed_at FROM c WHERE action = 'upsert'),
f AS (SELECT person_id, arg_max(final_worth, (observed_at, update_id)) AS worth, max(observed_at) AS at
      FROM worth_updates WHERE final_worth IS NOT NULL GROUP BY person_id),
r AS (SELECT m.* REPLACE (CASE WHEN f.at > m.worth_as_of THEN f.worth ELSE m.final_worth END AS final_worth,
                          CASE WHEN f.at > m.worth_as_of THEN f.at ELSE m.worth_as_of END AS worth_as_of)
      FROM m LEFT JOIN f ON m.person_id = f.person_id)
SELECT row_number() OVER (ORDER BY final_worth DESC NULLS LAST, person_id) AS position, * FROM r
"""


# ---------------------------------------------------------------- a new release against the stored list


def released_worths_of(lines: DataFrame) -> DataFrame:
    """(person_id, new_worth) of the persons on list lines; a person's last line
    by file name and line number counts, a worth that is no integer is null."""
    parsed = parse_list_lines(lines)
    rows = parsed.select("file_name", "line_no", parse_integer(field("fields", 0), spaces=True).alias("id"),
                         parse_integer(field("fields", 1), spaces=True).alias("worth"))
    last = F.max(F.struct("file_name", "line_no", "worth"))
    return group_valid(rows, F.col("id"), F.col("id").isNotNull(), "person_id", last["worth"].alias("new_worth"))


def list_release_changes_of(lines: DataFrame, people: DataFrame) -> DataFrame:
    """Per person on either side: ``new``, ``gone``, ``same`` or ``changed``, with both worths."""
    old = people.groupBy("person_id").agg(F.max(F.struct("recorded_at", "final_worth")).alias("r")) \
        .select("person_id", F.col("r.final_worth").alias("old_worth"), F.lit(True).alias("listed"))
    new = released_worths_of(lines).withColumn("released", F.lit(True))
    status = F.when(F.col("listed").isNull(), "new").when(F.col("released").isNull(), "gone") \
        .when(F.col("old_worth").eqNullSafe(F.col("new_worth")), "same").otherwise("changed")
    return old.join(new, "person_id", "full_outer").select("person_id", status.alias("status"), "old_worth", "new_worth")


def list_release_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who is new, gone or revalued in newly published list files against the stored list."""
    return list_release_changes_of(read_table(spark, tables_dir, RICH_LIST_LINES), read_table(spark, tables_dir, RICH_LIST))


LIST_RELEASE_CHANGES_SQL = f"""
WITH l AS (SELECT file_name, line_no, CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS person_id,
                  CASE WHEN regexp_full_match(f[2], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS worth
           FROM ({PARSED_LINES_SQL})),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY file_name DESC, line_no DESC) AS rn
                     FROM l WHERE person_id IS NOT NULL) WHERE rn = 1),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY recorded_at DESC, final_worth DESC NULLS LAST) AS rn
                     FROM rich_list) WHERE rn = 1)
SELECT coalesce(n.person_id, o.person_id) AS person_id,
       CASE WHEN o.person_id IS NULL THEN 'new' WHEN n.person_id IS NULL THEN 'gone'
            WHEN o.final_worth IS NOT DISTINCT FROM n.worth THEN 'same' ELSE 'changed' END AS status,
       o.final_worth AS old_worth, n.worth AS new_worth
FROM n FULL JOIN o ON n.person_id = o.person_id
"""


# ---------------------------------------------------------------- sectors month by month


def _month(ts: Column | str) -> Column:
    return F.trunc(utc_day(ts), "month")


def sector_of_person(people: DataFrame, sector: Column | None = None) -> DataFrame:
    """(person_id, category): the sector of each person's latest compiled row that
    has one, ties to the smallest text.  ``sector`` cleans the stored text first."""
    named = people.select("person_id", "recorded_at", (F.col("category") if sector is None else sector).alias("category")) \
        .where(F.col("category").isNotNull() & (F.col("category") != ""))
    latest = F.min(F.struct(*[k.alias(f"k{i}") for i, k in enumerate(desc_key(F.unix_micros("recorded_at")))], "category"))
    return named.groupBy("person_id").agg(latest.alias("r")).select("person_id", "r.category")


def monthly_sector_worth_of(feed: DataFrame, people: DataFrame) -> DataFrame:
    """Per month and sector: persons with a known worth and the sum of their last known worths.

    Only changes are moved: a person's last worth in a month, less that of the
    person's previous month with readings, is added to the sector in that month.
    Running sums over one row per sector and month then carry every worth
    forward, without a row per person and silent month.
    """
    readings = feed.where(F.col("final_worth").isNotNull())
    closes = readings.groupBy("person_id", _month("observed_at").alias("month")) \
        .agg(F.max(F.struct("observed_at", "update_id", "final_worth"))["final_worth"].alias("worth"))
    before = F.lag("worth").over(Window.partitionBy("person_id").orderBy("month"))
    changes = closes.select("person_id", "month", before.isNull().cast("bigint").alias("joined"),
                            (F.col("worth") - F.coalesce(before, F.lit(0))).alias("change"))
    per_sector = changes.join(sector_of_person(people), "person_id").groupBy("month", "category") \
        .agg(F.sum("joined").alias("joined"), F.sum("change").alias("change"))
    by_month = Window.partitionBy("category").orderBy("month")
    last_month = readings.agg(_month(F.max("observed_at"))).scalar()
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last_month)
    totals = per_sector.select("category", "month", until.alias("until"), F.sum("joined").over(by_month).alias("n"),
                               F.sum("change").over(by_month).alias("total_worth"))
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    return totals.select(months.alias("month"), "category", "n", "total_worth")


def monthly_sector_worth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each sector's total worth developed, every person's last known worth carried forward."""
    return monthly_sector_worth_of(read_table(spark, tables_dir, WORTH_UPDATES), read_table(spark, tables_dir, RICH_LIST))


MONTHLY_SECTOR_WORTH_SQL = """
WITH f AS (SELECT person_id, observed_at, update_id, final_worth,
                  date_trunc('month', timezone('UTC', observed_at))::DATE AS month
           FROM worth_updates WHERE final_worth IS NOT NULL),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM f),
s AS (SELECT person_id, arg_min(category, (-epoch_us(recorded_at), category)) AS category
      FROM rich_list WHERE category <> '' GROUP BY person_id),
w AS (SELECT m.month, f.person_id, arg_max(f.final_worth, (f.observed_at, f.update_id)) AS worth
      FROM months m JOIN f ON f.month <= m.month GROUP BY m.month, f.person_id)
SELECT w.month, s.category, count(*)::BIGINT AS n, sum(w.worth)::BIGINT AS total_worth
FROM w JOIN s ON w.person_id = s.person_id GROUP BY w.month, s.category
"""
