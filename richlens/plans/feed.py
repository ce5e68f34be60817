"""Jobs over the worth revaluation feed: deduplication, current worth, daily
closes and movers, validity intervals, lateness profiles, and applying the feed
and the list corrections to the stored list.

The feed is skewed: one person can hold a tenth of all messages.  Per-person
results are therefore aggregates (the greatest struct of observed_at,
update_id and worth) that combine in every task before the shuffle, and the
one job that needs each reading's predecessor splits the busiest persons' readings
into hour buckets first (see :func:`worth_history_intervals_of`).

Redelivered messages are identical rows with the same update_id.  Taking the
greatest reading is unaffected by copies, so those jobs skip a separate
deduplication shuffle; counting jobs deduplicate first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from richlens.functions.time import MICROS_PER_DAY, lag_micros, lag_seconds, utc_day, utc_hour
from richlens.operators.dedupe import distinct_by_key
from richlens.plans.people import sector_summary_of, top_per_group
from richlens.session import new_output_dir
from richlens.sources.sinks import write_table
from richlens.sources.tables import LIST_CORRECTIONS, RICH_LIST, WORTH_UPDATES, read_table

FEED_COLUMNS = ["update_id", "person_id", "observed_at", "final_worth", "feed", "ingested_at"]
LATE_COLUMNS = ["update_id", "person_id", "feed", "observed_at", "ingested_at", "lag_seconds"]
CORRECTED_COLUMNS = ["person_id", "final_worth", "category", "person_name", "age", "country", "cpi_country"]
# The origin of a row that only marks a person as deleted by a correction.
DELETED = "deleted"
# Persons whose histories are spread over tasks: at any size of the feed the others are small beside it.
BUSY_PERSONS = 1000


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WORTH_UPDATES)


def _valued(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("final_worth").isNotNull())


def newest(*by: str, payload: list[str]) -> Column:
    """Aggregate picking the row greatest in ``by``, carrying ``payload`` columns."""
    return F.max(F.struct(*[F.col(b) for b in by], *[F.col(p) for p in payload]))


# ---------------------------------------------------------------- deduplication and current worth


def dedupe_worth_updates_of(feed: DataFrame) -> DataFrame:
    """One row per update_id; readings of the same instant under other ids stay."""
    return distinct_by_key(feed, ["update_id"]).select(*FEED_COLUMNS)


def dedupe_worth_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Removes redelivered messages and writes the deduplicated feed as a Parquet table."""
    out = out_dir or new_output_dir(spark, "dedupe_worth_updates")
    write_table(dedupe_worth_updates_of(_feed(spark, tables_dir)), out)
    return spark.read.parquet(out)


DEDUPE_WORTH_UPDATES_SQL = "SELECT DISTINCT * FROM worth_updates"


def latest_worth_of(feed: DataFrame) -> DataFrame:
    """Per person, the valued reading with the latest observed_at (ties: greatest update_id)."""
    agg = _valued(feed).groupBy("person_id").agg(newest("observed_at", "update_id", payload=["final_worth"]).alias("r"))
    return agg.select("person_id", "r.final_worth", "r.observed_at", "r.update_id")


def latest_worth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current worth of every person in the feed: the most recent valued reading."""
    return latest_worth_of(_feed(spark, tables_dir))


LATEST_WORTH_SQL = """
SELECT person_id, arg_max(final_worth, (observed_at, update_id)) AS final_worth,
       max(observed_at) AS observed_at, arg_max(update_id, (observed_at, update_id)) AS update_id
FROM worth_updates WHERE final_worth IS NOT NULL GROUP BY person_id
"""


# ---------------------------------------------------------------- applying the feed to the list


def apply_worth_updates_of(people: DataFrame, feed: DataFrame) -> DataFrame:
    """Each list row with final_worth and worth_as_of replaced by the person's
    latest reading when that reading is later than the worth the row holds
    (worth_as_of, or recorded_at for a row that no reading has reached yet).

    Applying the same or an older feed to the result changes nothing.  The join is on
    person_id with one feed row per person; adaptive execution broadcasts the
    feed side only when its measured size is small.
    """
    latest = latest_worth_of(feed).select("person_id", F.col("final_worth").alias("_w"), F.col("observed_at").alias("_at"))
    rows = people if "worth_as_of" in people.columns else people.withColumn("worth_as_of", F.col("recorded_at"))
    joined = rows.join(latest, on="person_id", how="left")
    newer = F.col("_at").isNotNull() & (F.col("_at") > F.col("worth_as_of"))
    updated = joined.withColumn("final_worth", F.when(newer, F.col("_w")).otherwise(F.col("final_worth"))) \
        .withColumn("worth_as_of", F.when(newer, F.col("_at")).otherwise(F.col("worth_as_of")))
    return updated.drop("_w", "_at")


def apply_worth_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        stored_list: str | None = None) -> DataFrame:
    """Upserts the feed's newest worth into the stored list and writes the new version.

    The stored list is the Parquet table at ``stored_list`` (a version written
    by an earlier run, with worth_as_of) or, by default, the published list.
    The merged version keeps all stored columns and is written to a new folder;
    the stored table is only read.  Returns person_id, recorded_at, final_worth
    and worth_as_of.
    """
    out = out_dir or new_output_dir(spark, "apply_worth_updates")
    stored = spark.read.parquet(stored_list) if stored_list else read_table(spark, tables_dir, RICH_LIST)
    merged = apply_worth_updates_of(stored, _feed(spark, tables_dir))
    write_table(merged, out)
    return listed(spark.read.parquet(out)).select("person_id", "recorded_at", "final_worth", "worth_as_of")


APPLY_WORTH_UPDATES_SQL = f"""
WITH l AS ({LATEST_WORTH_SQL})
SELECT r.person_id, r.recorded_at,
       CASE WHEN l.observed_at > r.recorded_at THEN l.final_worth ELSE r.final_worth END AS final_worth,
       CASE WHEN l.observed_at > r.recorded_at THEN l.observed_at ELSE r.recorded_at END AS worth_as_of
FROM rich_list r LEFT JOIN l ON r.person_id = l.person_id
"""


def current_sector_summary_of(people: DataFrame, feed: DataFrame) -> DataFrame:
    """Sector summary of the list after the feed's newest readings are applied."""
    return sector_summary_of(apply_worth_updates_of(people, feed))


def current_sector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector summary of the list with the feed's newest worth applied."""
    return current_sector_summary_of(read_table(spark, tables_dir, RICH_LIST), _feed(spark, tables_dir))


CURRENT_SECTOR_SUMMARY_SQL = f"""
WITH l AS ({LATEST_WORTH_SQL}),
a AS (SELECT r.* REPLACE (CASE WHEN l.observed_at > r.recorded_at THEN l.final_worth ELSE r.final_worth END AS final_worth)
      FROM rich_list r LEFT JOIN l ON r.person_id = l.person_id),
s AS (SELECT * FROM a WHERE category <> '' AND final_worth IS NOT NULL AND person_name <> '')
SELECT category, count(*)::BIGINT AS n, sum(final_worth)::BIGINT AS total_worth,
       CAST(sum(final_worth)::BIGINT // count(*) AS DOUBLE) AS avg_worth,
       arg_min(person_name, (-final_worth, person_name)) FILTER (WHERE final_worth > 0) AS top_person
FROM s GROUP BY category
"""


def merge_list_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """The stored list with corrections merged in, all its columns kept, and origin.

    Per person the latest correction (changed_at, then change_id) decides: a
    delete removes all the person's rows, an upsert leaves exactly one row with
    the corrected values, recorded and valued at changed_at; columns that
    corrections do not carry are null.  The origin of a corrected row also names the
    change_id (``correction 17``), and a deleted person stays as a mark (``deleted
    18``); :func:`listed` takes both away.  Only later corrections apply, so
    older batches change nothing and later readings of a corrected worth stay.
    """
    payload = ["changed_at", *[c for c in CORRECTED_COLUMNS if c != "person_id"]]
    by = F.struct("changed_at", "change_id")
    rows = stored.withColumns({
        "origin": F.col("origin") if "origin" in stored.columns else F.lit("list"),
        "recorded_at": F.col("recorded_at") if "recorded_at" in stored.columns else F.lit(None).cast("timestamp")})
    rows = rows if "worth_as_of" in rows.columns else rows.withColumn("worth_as_of", F.col("recorded_at"))
    decided = corrections.withColumn("op", F.lower(F.trim("op"))).where(F.col("op").isin("upsert", "delete")).groupBy("person_id") \
        .agg(F.max(F.struct(by.alias("by"), "op", F.struct(*payload).alias("c"))).alias("r")).select("person_id", "r.by", "r.op", "r.c.*")
    merged = F.struct(F.col("recorded_at").alias("changed_at"), F.substring_index("origin", " ", -1).try_cast("bigint").alias("change_id"))
    applied = rows.where(F.col("origin") != "list").groupBy("person_id").agg(F.max(merged).alias("applied"))
    open_changes = decided.join(applied, "person_id", "left").where("applied IS NULL OR by > applied")
    kept = rows.join(open_changes.select("person_id"), "person_id", "left_anti")
    kind = F.when(F.col("op") == "upsert", "correction").otherwise(DELETED)
    given = {"recorded_at": F.col("changed_at"), "worth_as_of": F.col("changed_at"), "origin": F.concat_ws(" ", kind, F.col("by.change_id"))}
    changed = open_changes.select(*[
        (F.col(c) if c in CORRECTED_COLUMNS else given.get(c, F.lit(None))).cast(rows.schema[c].dataType).alias(c) for c in rows.columns])
    return kept.select(*rows.columns).unionByName(changed)


def listed(rows: DataFrame) -> DataFrame:
    """A stored list without the marks of deleted persons and the ids of corrections."""
    if "origin" not in rows.columns:
        return rows
    return rows.withColumn("origin", F.substring_index("origin", " ", 1)).where(F.col("origin") != DELETED)


def apply_list_corrections_of(people: DataFrame, corrections: DataFrame) -> DataFrame:
    """The corrected list's person columns and each row's origin: ``list`` or ``correction``."""
    return listed(merge_list_corrections(people, corrections)).select(*CORRECTED_COLUMNS, "origin")


def apply_list_corrections(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           stored_list: str | None = None) -> DataFrame:
    """Applies post-publication corrections to the stored list as one merge
    (update, insert, delete) and writes the new version with all its columns.

    The stored list is the Parquet table at ``stored_list`` (a version written
    by an earlier run) or, by default, the published list; it is only read.
    """
    out = out_dir or new_output_dir(spark, "apply_list_corrections")
    stored = spark.read.parquet(stored_list) if stored_list else read_table(spark, tables_dir, RICH_LIST)
    write_table(merge_list_corrections(stored, read_table(spark, tables_dir, LIST_CORRECTIONS)), out)
    return listed(spark.read.parquet(out)).select(*CORRECTED_COLUMNS, "origin")


APPLY_LIST_CORRECTIONS_SQL = """
WITH c AS (SELECT DISTINCT * REPLACE (lower(trim(op)) AS op) FROM list_corrections),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY changed_at DESC, change_id DESC) AS rn
                     FROM c WHERE op IN ('upsert', 'delete')) WHERE rn = 1)
SELECT person_id, final_worth, category, person_name, age, country, cpi_country, 'list' AS origin
FROM rich_list WHERE person_id NOT IN (SELECT person_id FROM d)
UNION ALL
SELECT person_id, final_worth, category, person_name, age, country, cpi_country, 'correction' FROM d WHERE op = 'upsert'
"""


# ---------------------------------------------------------------- histories and daily closes


def readings_of(feed: DataFrame) -> DataFrame:
    """One valued reading per (person, observed_at): the greatest update_id wins."""
    agg = _valued(feed).groupBy("person_id", "observed_at").agg(
        F.max(F.struct("update_id", "final_worth")).alias("r"))
    return agg.select("person_id", "observed_at", "r.update_id", "r.final_worth")


def busiest_persons(feed: DataFrame) -> list[int]:
    """The persons with the most readings: any other holds about a thousandth of all or less.

    They come from a sketch of fixed size, so only a choice of how to work may rest on them.
    """
    top = feed.where(F.col("person_id").isNotNull()).agg(F.call_function("approx_top_k", F.col("person_id"), F.lit(BUSY_PERSONS)).alias("top"))
    return [row["item"] for row in top.first()["top"] or []]


def _changes(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Readings whose worth differs from the one before (``before``) among those with equal
    ``keys``, and the time of the next such reading (``until``)."""
    by_time = Window.partitionBy(*keys).orderBy("observed_at")
    changed = readings.withColumn("before", F.lag("final_worth").over(by_time)).where("before IS NULL OR before <> final_worth")
    return changed.withColumn("until", F.lead("observed_at").over(by_time))


def _changes_by_hour(readings: DataFrame) -> DataFrame:
    """The same per person, without ever having all of a person's readings in one task.

    Changes are first found within each UTC hour.  Only the first and the last one of an hour
    depend on other hours, so these alone meet in a task per person.
    """
    changes = _changes(readings.withColumn("hour", utc_hour("observed_at")), ["person_id", "hour"])
    by_time = Window.partitionBy("person_id").orderBy("observed_at")
    later = Window.partitionBy("person_id").orderBy(F.desc("observed_at")).rowsBetween(Window.unboundedPreceding, -1)
    edges = changes.where("before IS NULL OR until IS NULL") \
        .withColumn("before", F.coalesce("before", F.lag("final_worth").over(by_time))) \
        .withColumn("real", F.expr("before IS NULL OR before <> final_worth")) \
        .withColumn("first_real", F.when(F.col("real"), F.col("observed_at")).otherwise(F.col("until"))) \
        .withColumn("until", F.coalesce("until", F.min("first_real").over(later)))
    inner = changes.where("before IS NOT NULL AND until IS NOT NULL")
    return inner.unionByName(edges.where("real").select(*inner.columns))


def worth_history_intervals_of(feed: DataFrame) -> DataFrame:
    """Periods of unchanged worth per person, in observed_at order.

    A reading starts an interval when its worth differs from the previous
    reading's.  Most persons have few readings: each one's whole history moves
    to one task once and is ordered there.  Only the histories of the busiest
    persons, of which one can hold a tenth of the feed, are spread by hours.
    """
    known = feed.where(F.col("person_id").isNotNull())
    busy = F.col("person_id").isin(busiest_persons(feed))
    changes = _changes(readings_of(known.where(~busy).repartition("person_id")), ["person_id"])
    spread = _changes_by_hour(readings_of(known.where(busy)))
    columns = ["person_id", "final_worth", F.col("observed_at").alias("valid_from"), F.col("until").alias("valid_to")]
    return changes.select(*columns).unionByName(spread.select(*columns)).where(F.col("valid_from").isNotNull())


def worth_history_intervals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validity intervals of each person's worth, written as a Parquet table."""
    out = out_dir or new_output_dir(spark, "worth_history_intervals")
    write_table(worth_history_intervals_of(_feed(spark, tables_dir)), out)
    return spark.read.parquet(out)


WORTH_HISTORY_INTERVALS_SQL = """
WITH r AS (SELECT person_id, observed_at, arg_max(final_worth, update_id) AS final_worth
           FROM worth_updates WHERE final_worth IS NOT NULL GROUP BY person_id, observed_at),
p AS (SELECT *, lag(final_worth) OVER (PARTITION BY person_id ORDER BY observed_at) AS prev FROM r),
s AS (SELECT person_id, final_worth, observed_at AS valid_from FROM p WHERE prev IS NULL OR prev <> final_worth)
SELECT person_id, final_worth, valid_from, lead(valid_from) OVER (PARTITION BY person_id ORDER BY valid_from) AS valid_to
FROM s
"""


def daily_close_worth_of(feed: DataFrame) -> DataFrame:
    """Per person and UTC day, the worth of the day's latest reading (ties: greatest update_id)."""
    agg = _valued(feed).groupBy("person_id", utc_day("observed_at").alias("day")) \
        .agg(newest("observed_at", "update_id", payload=["final_worth"]).alias("r"))
    return agg.select("person_id", "day", "r.final_worth")


def daily_close_worth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's closing worth for every UTC day with readings."""
    return daily_close_worth_of(_feed(spark, tables_dir))


DAILY_CLOSE_WORTH_SQL = """
SELECT person_id, CAST(timezone('UTC', observed_at) AS DATE) AS day, arg_max(final_worth, (observed_at, update_id)) AS final_worth
FROM worth_updates WHERE final_worth IS NOT NULL GROUP BY person_id, CAST(timezone('UTC', observed_at) AS DATE)
"""


def daily_top_movers_of(feed: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` persons whose close changed most since their previous close.

    The previous close is a window over a person's daily closes, at most one
    row per day however many readings the person has.  Ranking per day keeps
    only ``k`` rows per day and task before the shuffle.
    """
    closes = daily_close_worth_of(feed)
    by_day = Window.partitionBy("person_id").orderBy("day")
    moves = closes.withColumn("prev_worth", F.lag("final_worth").over(by_day)).where(F.col("prev_worth").isNotNull()) \
        .withColumn("change", F.col("final_worth") - F.col("prev_worth"))
    ranked = top_per_group(moves, ["day"], [F.abs(F.col("change")).desc(), F.col("person_id").asc()], k)
    return ranked.select("day", "rank", "person_id", "prev_worth", "final_worth", "change")


def daily_top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each UTC day, the ten persons whose closing worth changed most."""
    return daily_top_movers_of(_feed(spark, tables_dir))


DAILY_TOP_MOVERS_SQL = f"""
WITH c AS ({DAILY_CLOSE_WORTH_SQL}),
m AS (SELECT day, person_id, lag(final_worth) OVER (PARTITION BY person_id ORDER BY day) AS prev_worth, final_worth FROM c),
r AS (SELECT *, final_worth - prev_worth AS change,
             row_number() OVER (PARTITION BY day ORDER BY abs(final_worth - prev_worth) DESC, person_id)::INTEGER AS rank
      FROM m WHERE prev_worth IS NOT NULL)
SELECT day, rank, person_id, prev_worth, final_worth, change FROM r WHERE rank <= 10
"""


# ---------------------------------------------------------------- lateness


def _late(feed: DataFrame) -> Column:
    return lag_micros("ingested_at", "observed_at") > MICROS_PER_DAY


def late_updates_of(feed: DataFrame) -> DataFrame:
    """Distinct messages ingested more than 24 hours after the instant they describe.

    The lateness filter runs before deduplication, so only late messages are shuffled.
    """
    late = feed.where(_late(feed)).withColumn("lag_seconds", lag_seconds("ingested_at", "observed_at"))
    return distinct_by_key(late, ["update_id"]).select(*LATE_COLUMNS)


def late_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed messages that arrived more than a day after the instant they describe."""
    return late_updates_of(_feed(spark, tables_dir))


LATE_UPDATES_SQL = """
SELECT DISTINCT update_id, person_id, feed, observed_at, ingested_at,
       floor((epoch_us(ingested_at) - epoch_us(observed_at)) / 1000000)::BIGINT AS lag_seconds
FROM worth_updates WHERE epoch_us(ingested_at) - epoch_us(observed_at) > 86400000000
"""


def feed_lag_summary_of(feed: DataFrame) -> DataFrame:
    """Per feed: messages, late (over 24 h), early (negative lag) and the greatest lag in seconds."""
    lag = lag_micros("ingested_at", "observed_at")
    once = distinct_by_key(feed.select("update_id", "feed", lag.alias("lag")), ["update_id"])
    agg = once.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("lag") > MICROS_PER_DAY).cast("bigint").alias("n_late"),
        F.count_if(F.col("lag") < 0).cast("bigint").alias("n_early"),
        F.max("lag").alias("max_lag"))
    return agg.select("feed", "n", "n_late", "n_early",
                      F.floor(F.col("max_lag") / 1_000_000).cast("bigint").alias("max_lag_seconds"))


def feed_lag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay profile of each feed."""
    return feed_lag_summary_of(_feed(spark, tables_dir))


FEED_LAG_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT update_id, feed, epoch_us(ingested_at) - epoch_us(observed_at) AS lag FROM worth_updates)
SELECT feed, count(*)::BIGINT AS n, count(*) FILTER (WHERE lag > 86400000000)::BIGINT AS n_late,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS n_early, floor(max(lag) / 1000000)::BIGINT AS max_lag_seconds
FROM d GROUP BY feed
"""


def hourly_update_counts_of(feed: DataFrame) -> DataFrame:
    """Per UTC hour of the valued instant: distinct messages and distinct persons.

    Counting per (hour, person) first keeps the distinct-person count an
    ordinary two-level aggregate.
    """
    once = distinct_by_key(feed.select("update_id", "person_id", "observed_at"), ["update_id"])
    per_person = once.groupBy(utc_hour("observed_at").alias("hour"), "person_id").agg(F.count(F.lit(1)).alias("c"))
    return per_person.groupBy("hour").agg(F.sum("c").cast("bigint").alias("n_updates"),
                                          F.count(F.lit(1)).alias("n_persons"))


def hourly_update_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of feed messages and distinct persons per UTC hour of the valued instant."""
    return hourly_update_counts_of(_feed(spark, tables_dir))


HOURLY_UPDATE_COUNTS_SQL = """
SELECT date_trunc('hour', observed_at) AS hour, count(DISTINCT update_id)::BIGINT AS n_updates,
       count(DISTINCT person_id)::BIGINT AS n_persons
FROM worth_updates GROUP BY 1
"""


# ---------------------------------------------------------------- change since publication


def sector_worth_change_of(people: DataFrame, feed: DataFrame) -> DataFrame:
    """Per sector: total worth as published, total after the feed's newest
    readings are applied, the change and the change in percent of the
    published total (null when that is 0).

    Both totals come from one pass over the list joined to one feed row per
    person; the sector rule (sector, worth and name present) applies to the
    published and the current row alike.
    """
    current = apply_worth_updates_of(people.withColumn("published_worth", F.col("final_worth")), feed)
    rows = current.where(F.col("category").isNotNull() & (F.col("category") != "")
                         & F.col("person_name").isNotNull() & (F.col("person_name") != ""))
    agg = rows.groupBy("category").agg(
        F.coalesce(F.sum("published_worth"), F.lit(0)).cast("bigint").alias("published_total"),
        F.coalesce(F.sum("final_worth"), F.lit(0)).cast("bigint").alias("current_total"))
    change = F.col("current_total") - F.col("published_total")
    pct = F.when(F.col("published_total") != 0, change.cast("double") * 100 / F.col("published_total").cast("double"))
    return agg.select("category", "published_total", "current_total", change.alias("change"), pct.alias("pct_change"))


def sector_worth_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each sector's total worth moved between publication and the feed's newest readings."""
    return sector_worth_change_of(read_table(spark, tables_dir, RICH_LIST), _feed(spark, tables_dir))


SECTOR_WORTH_CHANGE_SQL = f"""
WITH l AS ({LATEST_WORTH_SQL}),
a AS (SELECT r.category, r.final_worth AS published_worth,
             CASE WHEN l.observed_at > r.recorded_at THEN l.final_worth ELSE r.final_worth END AS final_worth
      FROM rich_list r LEFT JOIN l ON r.person_id = l.person_id
      WHERE r.category <> '' AND r.person_name <> ''),
s AS (SELECT category, coalesce(sum(published_worth), 0)::BIGINT AS published_total,
             coalesce(sum(final_worth), 0)::BIGINT AS current_total FROM a GROUP BY category)
SELECT category, published_total, current_total, current_total - published_total AS change,
       CASE WHEN published_total <> 0 THEN (current_total - published_total)::DOUBLE * 100 / published_total::DOUBLE END
         AS pct_change
FROM s
"""
