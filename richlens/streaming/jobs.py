"""Structured Streaming jobs: the list, the notes and the worth feed read as
streams of landed rows, with results that survive a stop and a restart.

Sources are the tables' Parquet files read with the file stream source; new
files landing beside them are picked up as later batches.  Every query keeps
its progress and state in a checkpoint folder, so a restart after a stop (or a
lost executor) resumes from the last committed batch.

Two kinds of result:

* Append results (ingested lines, deduplicated messages, late alerts, hourly
  counts) go to a Parquet file sink, which records each committed batch in its
  own log: a replayed batch is never written twice, and readers of the folder
  see committed files only.
* Running results (word counts, sector and country summaries, current worth)
  are stateful aggregations in update mode.  Each batch's changed rows are
  added by ``foreachBatch`` and folded into a snapshot every few batches.  The
  current value of a key is its row from the latest batch
  (:func:`current_rows`), found in the last snapshot or the batches after it.

Each job runs until everything that has landed is processed
(``availableNow``) and returns the result table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from richlens.functions.text import words
from richlens.functions.time import MICROS_PER_DAY, lag_micros, lag_seconds
from richlens.operators.aggregates import truncated_mean
from richlens.plans.people import COUNTRY_COLUMNS, country_aggregates, sector_aggregates, sector_rows
from richlens.session import new_output_dir
from richlens.sources.lines import classify_list_lines
from richlens.sources.tables import BIO_NOTES, RICH_LIST, RICH_LIST_LINES, WORTH_UPDATES, table_path

PEOPLE_LINE_COLUMNS = ["file_name", "line_no", "person_id", "final_worth", "category", "person_name", "age",
                       "country", "cpi_country"]
FEED_COLUMNS = ["update_id", "person_id", "observed_at", "final_worth", "feed", "ingested_at"]
# Batches between two snapshots of a running result, and the mark of a result without one.
FOLD_EVERY = 20
NO_SNAPSHOT = -1
# The persons of one hour are dealt out over so many state rows.
PERSON_SHARES = 8
LATE_COLUMNS = ["update_id", "person_id", "feed", "observed_at", "ingested_at", "lag_seconds"]


# ---------------------------------------------------------------- sources and sinks


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` as a stream: its Parquet file, and any file landing
    beside it under the same name pattern, in arrival order."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob pattern: the file source watches the folder for matching files.
    return reader.parquet(path + "*")


def run_append(stream: DataFrame, out_dir: str, partition_by: list[str] | None = None) -> None:
    """Appends every row of ``stream`` once to a Parquet table at ``out_dir/table``."""
    writer = stream.writeStream.format("parquet").outputMode("append") \
        .option("path", f"{out_dir}/table").option("checkpointLocation", f"{out_dir}/checkpoint") \
        .trigger(availableNow=True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start().awaitTermination()


def run_updates(stream: DataFrame, out_dir: str, keys: list[str], fold_every: int = FOLD_EVERY) -> None:
    """Adds each batch's changed rows of a running aggregate to ``out_dir/changes``, and
    folds them into a snapshot of all current rows after every ``fold_every`` batches.

    A snapshot counts once its number stands in ``out_dir/folds``, so a stop while
    one is written leaves the older one in force.  A replayed batch adds the same
    rows again, which changes no current row.
    """
    spark = stream.sparkSession
    _record_fold(spark, out_dir, NO_SNAPSHOT)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out_dir}/changes/batch_id={batch_id}")
        if (batch_id + 1) % fold_every == 0:
            _newest_rows(batch.sparkSession, out_dir, keys).write.mode("append").parquet(f"{out_dir}/snapshots/upto={batch_id}")
            _record_fold(batch.sparkSession, out_dir, batch_id)

    stream.writeStream.outputMode("update").foreachBatch(write_batch) \
        .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def _record_fold(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    spark.range(1).select(F.lit(batch_id).alias("upto")).coalesce(1).write.mode("append").parquet(f"{out_dir}/folds")


def _newest_rows(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The newest row per key with its batch_id, from the last snapshot and the batches after it."""
    folded = spark.read.parquet(f"{out_dir}/folds").agg(F.max("upto")).first()[0]
    rows = spark.read.parquet(f"{out_dir}/changes").where(F.col("batch_id") > folded)
    if folded != NO_SNAPSHOT:
        rows = rows.unionByName(spark.read.parquet(f"{out_dir}/snapshots/upto={folded}"))
    payload = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *payload)).alias("r"))
    return newest.select(*keys, "r.*")


def current_rows(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The current row per key of a running result; reads one snapshot and the batches after it."""
    return _newest_rows(spark, out_dir, keys).drop("batch_id")


def _run(spark: SparkSession, name: str, out_dir: str | None, body: Callable[[str], DataFrame]) -> DataFrame:
    out = out_dir or new_output_dir(spark, name)
    return body(out)


# ---------------------------------------------------------------- running aggregates


def stream_word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word frequencies over biography notes as they arrive."""
    def body(out: str) -> DataFrame:
        notes = table_stream(spark, tables_dir, BIO_NOTES, max_files_per_trigger)
        counts = notes.select(F.explode(words("body")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        run_updates(counts, out, ["word"])
        return current_rows(spark, out, ["word"])
    return _run(spark, "stream_word_count", out_dir, body)


def stream_sector_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Sector summary kept current while list rows arrive."""
    def body(out: str) -> DataFrame:
        people = table_stream(spark, tables_dir, RICH_LIST, max_files_per_trigger)
        running = sector_rows(people).groupBy("category").agg(*sector_aggregates())
        run_updates(running, out, ["category"])
        current = current_rows(spark, out, ["category"])
        return current.select("category", "n", "total_worth", truncated_mean("total_worth", "n").alias("avg_worth"),
                              "top_person")
    return _run(spark, "stream_sector_summary", out_dir, body)


def stream_country_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Country summary kept current while list rows arrive; a later row with a
    smaller person_id changes the country's CPI."""
    def body(out: str) -> DataFrame:
        people = table_stream(spark, tables_dir, RICH_LIST, max_files_per_trigger)
        rows = people.where(F.col("country").isNotNull() & (F.col("country") != ""))
        running = rows.groupBy("country").agg(*country_aggregates())
        run_updates(running, out, ["country"])
        return current_rows(spark, out, ["country"]).select(*COUNTRY_COLUMNS)
    return _run(spark, "stream_country_summary", out_dir, body)


def stream_latest_worth(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Current-worth table per person, upserted from the feed; an older reading
    (by observed_at, then update_id) never replaces a newer one."""
    def body(out: str) -> DataFrame:
        feed = table_stream(spark, tables_dir, WORTH_UPDATES, max_files_per_trigger)
        newest = F.max(F.struct("observed_at", "update_id", "final_worth"))
        running = feed.where(F.col("final_worth").isNotNull()).groupBy("person_id").agg(newest.alias("r")) \
            .select("person_id", "r.final_worth", "r.observed_at", "r.update_id")
        run_updates(running, out, ["person_id"])
        return current_rows(spark, out, ["person_id"]).select("person_id", "final_worth", "observed_at", "update_id")
    return _run(spark, "stream_latest_worth", out_dir, body)


# ---------------------------------------------------------------- appended results


def stream_ingest_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Parses newly landed raw list lines into the typed people table
    (``outcome=accepted``) and a quarantine (``outcome=rejected``); skipped
    blank and header lines land under their own outcomes, so no filter re-runs
    the parse."""
    def body(out: str) -> DataFrame:
        lines = table_stream(spark, tables_dir, RICH_LIST_LINES, max_files_per_trigger)
        kept = F.when(F.col("outcome") == "rejected", F.col("value"))
        run_append(classify_list_lines(lines).withColumn("value", kept), out, partition_by=["outcome"])
        table = spark.read.parquet(f"{out}/table")
        return table.where(F.col("outcome") == "accepted").select(*PEOPLE_LINE_COLUMNS)
    return _run(spark, "stream_ingest_lines", out_dir, body)


def stream_dedupe_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None, within: str | None = None) -> DataFrame:
    """Passes each feed message on once, dropping redeliveries in any later batch.

    By default the seen update_ids are kept as streaming state, so copies are
    caught however far apart they arrive (use the RocksDB state store for large
    feeds).  With ``within`` (for example ``"1 hour"``) the state is bounded:
    ids are forgotten once the arrival-time watermark has passed them by that
    much, which is exact as long as copies arrive within that delay.
    """
    def body(out: str) -> DataFrame:
        feed = table_stream(spark, tables_dir, WORTH_UPDATES, max_files_per_trigger)
        if within:
            once = feed.withWatermark("ingested_at", within).dropDuplicatesWithinWatermark(["update_id"])
        else:
            once = feed.dropDuplicates(["update_id"])
        run_append(once, out)
        return spark.read.parquet(f"{out}/table").select(*FEED_COLUMNS)
    return _run(spark, "stream_dedupe_updates", out_dir, body)


def late(feed: DataFrame) -> Column:
    return lag_micros("ingested_at", "observed_at") > MICROS_PER_DAY


def stream_late_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Emits each message ingested more than a day after its instant once.

    Only late messages enter the deduplication state.
    """
    def body(out: str) -> DataFrame:
        feed = table_stream(spark, tables_dir, WORTH_UPDATES, max_files_per_trigger)
        alerts = feed.where(late(feed)).dropDuplicates(["update_id"]) \
            .withColumn("lag_seconds", lag_seconds("ingested_at", "observed_at")).select(*LATE_COLUMNS)
        run_append(alerts, out)
        return spark.read.parquet(f"{out}/table").select(*LATE_COLUMNS)
    return _run(spark, "stream_late_alerts", out_dir, body)


def _distinct(column: str) -> Column:
    """Number of distinct values, null being one; unlike ``count_distinct`` it works on streams."""
    return F.size(F.collect_set(column)) + F.max(F.col(column).isNull().cast("int"))


def stream_hourly_update_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None, delay: str = "1 day") -> DataFrame:
    """Messages and distinct persons per UTC hour of the valued instant,
    finalised once the watermark (greatest observed_at seen minus ``delay``)
    passes the hour; messages arriving after that are dropped.

    Redeliveries count once: they repeat the instant and the person, so they meet
    in the same set of ids.  The state has one row per hour and share of the
    persons, with the ids seen, and is released when the hour is final.
    """
    def body(out: str) -> DataFrame:
        feed = table_stream(spark, tables_dir, WORTH_UPDATES, max_files_per_trigger).withWatermark("observed_at", delay)
        share = F.pmod(F.xxhash64("person_id"), F.lit(PERSON_SHARES)).alias("share")
        seen = feed.groupBy(F.window("observed_at", "1 hour").alias("w"), share) \
            .agg(_distinct("update_id").alias("updates"), _distinct("person_id").alias("persons"))
        hourly = seen.groupBy("w").agg(F.sum("updates").alias("n_updates"), F.sum("persons").alias("n_persons"))
        run_append(hourly.select(F.col("w.start").alias("hour"), "n_updates", "n_persons"), out)
        return spark.read.parquet(f"{out}/table")
    return _run(spark, "stream_hourly_update_counts", out_dir, body)

