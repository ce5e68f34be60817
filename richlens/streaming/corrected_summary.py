"""The sector summary kept current while corrections of the list arrive.

Counts and totals take rows back by subtraction.  The richest person of a sector
can't be had that way, so each sector keeps a reserve: its greatest worths with
their names, down to a floor.  Corrections above the floor change the reserve,
those below it don't matter.  Only when a sector's reserve has run empty are that
sector's rows read again.

After each batch a new version of the summary (a few rows for each sector) and the
batch's decisions are written under the batch's number.  A batch works from the
version before it and from decisions of earlier batches only, so one that is
replayed after a stop writes the same rows again, which readers count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from richlens.operators.aggregates import truncated_mean
from richlens.plans.people import sector_rows
from richlens.session import new_output_dir
from richlens.sources.sinks import stored
from richlens.sources.tables import LIST_CORRECTIONS, RICH_LIST, read_table
from richlens.streaming.jobs import table_stream

RESERVE = 50
ROW = ["category", "person_name", "final_worth"]


def _place(worth: Column, name: Column) -> Column:
    """Orders by worth descending, then name."""
    return F.struct((-worth).alias("k"), name.alias("name"))


def _reserves(entries: DataFrame, size: int) -> DataFrame:
    """(category, reserve, floor) from counted entries (category, place, n): the first ``size``
    places, and the last of them if others were cut off behind it."""
    order = F.row_number().over(Window.partitionBy("category").orderBy("place"))
    kept = entries.withColumn("nth", order).where(F.col("nth") <= size + 1)
    inside = F.col("nth") <= size
    held = F.array_sort(F.collect_list(F.when(inside, F.struct("place", "n"))))
    return kept.groupBy("category").agg(held.alias("reserve"), F.when(F.max("nth") > size, F.max(F.when(inside, F.col("place")))).alias("cut"))


def _entries(rows: DataFrame) -> DataFrame:
    """Counts of each positive worth and name in a sector; ``sign`` -1 takes a row back."""
    return rows.where("final_worth > 0").groupBy("category", _place(F.col("final_worth"), F.col("person_name")).alias("place")).agg(F.sum("sign").alias("n"))


def first_version(people: DataFrame, reserve: int = RESERVE) -> DataFrame:
    """Per sector: rows, total worth, reserve and floor of the list as published."""
    rows = sector_rows(people).select(*ROW, F.lit(1).alias("sign"))
    totals = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"), F.sum("final_worth").alias("total_worth"))
    return totals.join(_reserves(_entries(rows), reserve), "category", "left").select("category", "n", "total_worth", "reserve", F.col("cut").alias("floor"))


def latest_decisions(corrections: DataFrame) -> DataFrame:
    """(person_id, decision): each person's latest correction (changed_at, then change_id) with its values."""
    decision = F.struct("changed_at", "change_id", F.lower(F.trim("op")).alias("op"), *ROW)
    return corrections.groupBy("person_id").agg(F.max(decision).alias("decision"))


def next_version(version: DataFrame, changed: DataFrame, people: DataFrame, current: DataFrame, reserve: int = RESERVE) -> DataFrame:
    """``version`` after the decisions in ``changed`` (person_id, decision, previous).

    ``people`` is the published list; ``current`` holds all rows as they stand
    after these decisions and is read only for sectors with an empty reserve.
    """
    upserted = lambda name: changed.where(F.col(f"{name}.op") == "upsert").select(f"{name}.*").select(*ROW)
    listed = people.join(changed.where("previous IS NULL").select("person_id"), "person_id", "left_semi").select(*ROW)
    rows = sector_rows(upserted("decision")).withColumn("sign", F.lit(1)) \
        .unionByName(sector_rows(upserted("previous").unionByName(listed)).withColumn("sign", F.lit(-1)))
    change = stored(rows, "summary_changes")

    counts = version.select("category", "n", "total_worth").unionByName(change.select("category", F.col("sign").alias("n"), (F.col("sign") * F.col("final_worth")).alias("total_worth")))
    totals = counts.groupBy("category").agg(F.sum("n").alias("n"), F.sum("total_worth").alias("total_worth")).where("n > 0")
    floors = version.select("category", "floor")
    held = version.select("category", F.explode("reserve").alias("e")).select("category", "e.place", "e.n")
    tracked = _entries(change).join(F.broadcast(floors), "category", "left").where(F.col("floor").isNull() | (F.col("place") <= F.col("floor"))).drop("floor")
    left = held.unionByName(tracked).groupBy("category", "place").agg(F.sum("n").alias("n")).where("n > 0")
    kept = _reserves(left, reserve).withColumnRenamed("cut", "new_floor")
    merged = stored(totals.join(floors, "category", "left").join(kept, "category", "left").select(
        "category", "n", "total_worth", "reserve", F.coalesce("new_floor", "floor").alias("floor")), "summary_version")

    empty = merged.where("reserve IS NULL AND floor IS NOT NULL").select("category")
    if empty.isEmpty():
        return merged
    again = _reserves(_entries(sector_rows(current).join(F.broadcast(empty), "category", "left_semi").select(*ROW, F.lit(1).alias("sign"))), reserve)
    reread = merged.join(empty, "category", "left_semi").select("category", "n", "total_worth").join(again, "category", "left") \
        .select("category", "n", "total_worth", "reserve", F.col("cut").alias("floor"))
    return merged.join(empty, "category", "left_anti").unionByName(reread)


def summary_of_version(version: DataFrame) -> DataFrame:
    """The sector summary that a version stands for."""
    return version.select("category", "n", "total_worth", truncated_mean("total_worth", "n").alias("avg_worth"), F.get("reserve", F.lit(0))["place"]["name"].alias("top_person"))


def stream_corrected_sector_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                    max_files_per_trigger: int | None = None, reserve: int = RESERVE) -> DataFrame:
    """Applies newly landed corrections to the sector summary of the published list and returns it.

    A person's latest correction decides, in whatever order corrections arrive: a
    delete takes all the person's rows out, an upsert leaves one row with its
    values.  Call it again with the same ``out_dir`` to go on after a stop.
    """
    out = out_dir or new_output_dir(spark, "stream_corrected_sector_summary")
    people = read_table(spark, tables_dir, RICH_LIST).select("person_id", *ROW)
    versions, decisions = f"{out}/versions", f"{out}/decisions"
    nothing = latest_decisions(read_table(spark, tables_dir, LIST_CORRECTIONS)).where("false")

    def decided(until: int) -> DataFrame:
        """Each person's decision after the batches before ``until``."""
        if until == 0:
            return nothing
        return spark.read.parquet(decisions).where(F.col("batch_id") < until).groupBy("person_id").agg(F.max("decision").alias("decision"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = stored(latest_decisions(batch), "new_decisions")
        before = decided(batch_id).join(new.select("person_id"), "person_id", "left_semi").withColumnRenamed("decision", "previous")
        changed = stored(new.join(before, "person_id", "left").where("previous IS NULL OR decision > previous"), "changed_decisions")
        changed.select("person_id", "decision").write.mode("append").parquet(f"{decisions}/batch_id={batch_id}")
        after = decided(batch_id + 1)
        current = people.join(after.select("person_id"), "person_id", "left_anti").select(*ROW) \
            .unionByName(after.where("decision.op = 'upsert'").select("decision.*").select(*ROW))
        version = spark.read.parquet(f"{versions}/batch_id={batch_id - 1}").distinct() if batch_id else stored(first_version(people, reserve), "first_version")
        next_version(version, changed, people, current, reserve).write.mode("append").parquet(f"{versions}/batch_id={batch_id}")

    table_stream(spark, tables_dir, LIST_CORRECTIONS, max_files_per_trigger).writeStream.foreachBatch(apply) \
        .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    last = spark.read.parquet(versions).agg(F.max("batch_id")).first()[0]
    return summary_of_version(spark.read.parquet(f"{versions}/batch_id={last}").distinct())


CORRECTED_SECTOR_SUMMARY_SQL = """
WITH d AS (SELECT *, lower(trim(op)) AS action, row_number() OVER (PARTITION BY person_id ORDER BY changed_at DESC, change_id DESC) AS rn
           FROM list_corrections),
a AS (SELECT category, person_name, final_worth FROM rich_list WHERE person_id NOT IN (SELECT person_id FROM d)
      UNION ALL SELECT category, person_name, final_worth FROM d WHERE rn = 1 AND action = 'upsert')
SELECT category, count(*)::BIGINT AS n, sum(final_worth)::BIGINT AS total_worth, CAST(sum(final_worth)::BIGINT // count(*) AS DOUBLE) AS avg_worth,
       arg_min(person_name, (-final_worth, person_name)) FILTER (WHERE final_worth > 0) AS top_person
FROM a WHERE category <> '' AND person_name <> '' AND final_worth IS NOT NULL GROUP BY category
"""
