"""Jobs that watch the worth feed as it arrives: alerts on fast moves, and list
corrections set beside the readings around them.

Both deal a person's rows out by week, so that one busy person is spread over
several tasks, and in both every row counts once whatever is replayed after a stop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from richlens.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR
from richlens.session import new_output_dir
from richlens.sources.tables import LIST_CORRECTIONS, WORTH_UPDATES
from richlens.streaming.jobs import run_append, table_stream

MICROS_PER_WEEK = 7 * MICROS_PER_DAY
# Readings observed this long before the newest one are no longer waited for.
LATEST = "32 days 1 second"
ALERT_COLUMNS = ["update_id", "person_id", "observed_at", "final_worth"]
# Persons of one week are dealt out over so many groups, each with one state entry.
LANES = 32
_READING = np.dtype([("id", "<i8"), ("person", "<i8"), ("at", "<i8"), ("worth", "<i8"), ("own", "?"), ("alerted", "?")])


def _week(ts: Column | str) -> Column:
    return F.floor(F.unix_micros(ts) / MICROS_PER_WEEK)


def _extremes(values: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of ``values`` from each first place to each last, both included."""
    levels, sizes = [values], np.log2(lasts - firsts + 1).astype(int)
    for k in range(sizes.max(initial=0)):
        levels.append(pick(levels[-1][: -(1 << k)], levels[-1][1 << k :]))
    return np.array([pick(levels[k][a], levels[k][b - (1 << k) + 1]) for k, a, b in zip(sizes, firsts, lasts)])


def moved(at: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """Which readings (in order of time) differ by more than a quarter from another of the 24 hours up to them.

    The difference to a reading y, four times over and less y's size, first falls and
    then rises with y, so the least and the greatest worth of the 24 hours decide.
    """
    firsts, lasts = np.searchsorted(at, at - MICROS_PER_DAY, "left"), np.searchsorted(at, at, "right") - 1
    return np.logical_or.reduce([4 * np.abs(worth - y) > np.abs(y) for y in (_extremes(worth, firsts, lasts, np.minimum), _extremes(worth, firsts, lasts, np.maximum))])


def _alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """New alerts of some persons in one week; the state holds that week's readings and those of the day before it."""
    if state.hasTimedOut:
        state.remove()
        return
    held = np.frombuffer(state.get[0], _READING) if state.exists else np.zeros(0, _READING)
    for batch in batches:
        new = np.zeros(len(batch), _READING)
        new["id"], new["person"], new["at"], new["worth"], new["own"] = (batch[c] for c in ("update_id", "person_id", "at", "final_worth", "own"))
        held = np.concatenate([held, new])
    held = held[np.unique(held["id"], return_index=True)[1]]  # a redelivery comes after the reading it repeats
    held = held[np.lexsort([held["at"], held["person"]])]
    # the weeks of different persons follow each other on one line of time, a month apart
    apart = np.unique(held["person"], return_inverse=True)[1] * 31 * MICROS_PER_DAY
    raised = held["own"] & ~held["alerted"] & moved(apart + held["at"] - int(key[1]) * MICROS_PER_WEEK, held["worth"])
    held["alerted"] |= raised
    state.update((held.tobytes(),))
    week_end = (int(key[1]) + 1) * MICROS_PER_WEEK // 1000
    state.setTimeoutTimestamp(max(week_end, state.getCurrentWatermarkMs()) + 1)
    found = held[raised]
    yield pd.DataFrame({"update_id": found["id"], "person_id": found["person"], "at": found["at"], "final_worth": found["worth"]})


def stream_fast_moves(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
                      lanes: int = LANES) -> DataFrame:
    """Raises an alert for each reading that differs by more than a quarter from another
    reading of the same person in the 24 hours up to it, whichever arrives first.

    State is dropped when no reading of its week is waited for any longer; a
    reading observed more than 32 days before the newest one may be ignored.
    ``lanes`` spreads the persons of a week; raise it with the number of readings,
    and keep it for as long as the same ``out_dir`` is used.
    """
    out = out_dir or new_output_dir(spark, "stream_fast_moves")
    feed = table_stream(spark, tables_dir, WORTH_UPDATES, max_files_per_trigger).where(F.col("final_worth").isNotNull()).withWatermark("observed_at", LATEST)
    week = _week("observed_at")
    day_later = F.floor((F.unix_micros("observed_at") + MICROS_PER_DAY) / MICROS_PER_WEEK)
    weeks = F.when(day_later > week, F.array(week, day_later)).otherwise(F.array(week))
    dealt = feed.select("update_id", "person_id", "observed_at", F.unix_micros("observed_at").alias("at"), "final_worth", F.explode(weeks).alias("week")) \
        .withColumns({"own": F.col("week") == week, "lane": F.pmod(F.xxhash64("person_id"), F.lit(lanes))})
    alerts = dealt.groupBy("lane", "week").applyInPandasWithState(
        _alerts, "update_id bigint, person_id bigint, at bigint, final_worth bigint", "readings binary", "append", GroupStateTimeout.EventTimeTimeout)
    run_append(alerts.select("update_id", "person_id", F.timestamp_micros("at").alias("observed_at"), "final_worth"), out)
    return spark.read.parquet(f"{out}/table").select(*ALERT_COLUMNS)


FAST_MOVES_SQL = """
WITH r AS (SELECT DISTINCT update_id, person_id, observed_at, final_worth FROM worth_updates WHERE final_worth IS NOT NULL)
SELECT a.update_id, a.person_id, a.observed_at, a.final_worth FROM r a
WHERE EXISTS (SELECT 1 FROM r b WHERE b.person_id = a.person_id AND b.update_id <> a.update_id AND b.observed_at <= a.observed_at
              AND b.observed_at >= a.observed_at - INTERVAL 24 HOUR AND 4 * abs(a.final_worth - b.final_worth) > abs(b.final_worth))
"""


# ---------------------------------------------------------------- corrections beside the readings around them


def _weeks_around(changes: DataFrame) -> DataFrame:
    """The corrections once for each week that readings beside them may lie in.

    They are few, so joins hold them in memory and let the many readings pass by.
    """
    week = F.floor(F.col("at") / MICROS_PER_WEEK)
    return changes.select(F.col("id").alias("change_id"), "person_id", (F.col("at") - MICROS_PER_WEEK).alias("since"), (F.col("at") + MICROS_PER_WEEK).alias("until"),
                          F.explode(F.sequence(week - 1, week + 1)).alias("week")).hint("shuffle_hash")


def _in_reach(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """The readings, with their week and hour, from a week before the first correction to a week after the last."""
    first, last = changes.agg(F.min("at"), F.max("at")).first()
    reach = F.lit(False) if first is None else F.col("at").between(first - MICROS_PER_WEEK, last + MICROS_PER_WEEK)
    return readings.where(reach).withColumns({"week": F.floor(F.col("at") / MICROS_PER_WEEK), "hour": F.floor(F.col("at") / MICROS_PER_HOUR)})


def _readings_beside(changes: DataFrame, readings: DataFrame) -> DataFrame:
    """(change_id, n_readings, low_worth, high_worth) of corrections with readings at most 7 days away.

    A busy person has many corrections with many readings beside each, so readings are
    summed up by the hour; only in the first and last hour are they looked at singly.
    """
    near, sought = _in_reach(readings, changes), _weeks_around(changes)
    first_hour, last_hour = (F.floor(F.col(c) / MICROS_PER_HOUR) for c in ("since", "until"))
    hours = near.join(sought.select("person_id", "week").hint("shuffle_hash"), ["person_id", "week"], "left_semi") \
        .dropDuplicates(["person_id", "week", "hour", "id"]).groupBy("person_id", "week", "hour") \
        .agg(F.count(F.lit(1)).alias("n"), F.min("worth").alias("low"), F.max("worth").alias("high"))
    whole = hours.join(sought, ["person_id", "week"]).where((F.col("hour") > first_hour) & (F.col("hour") < last_hour)).select("change_id", "n", "low", "high")
    ends = sought.drop("week").distinct().withColumn("hour", F.explode(F.array(first_hour, last_hour))).hint("shuffle_hash")
    single = near.join(ends, ["person_id", "hour"]).where(F.col("at").between(F.col("since"), F.col("until"))) \
        .dropDuplicates(["change_id", "id"]).select("change_id", F.lit(1).cast("bigint").alias("n"), F.col("worth").alias("low"), F.col("worth").alias("high"))
    return whole.unionByName(single).groupBy("change_id").agg(F.sum("n").alias("n_readings"), F.min("low").alias("low_worth"), F.max("high").alias("high_worth"))


def stream_check_corrections(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None, within: str | None = None) -> DataFrame:
    """Each correction that changes a person, with number, least and greatest worth of the
    person's readings at most 7 days before or after it.

    Each batch is stored, and the corrections in it or near its readings are checked
    against all readings so far, so it doesn't matter which is ahead.  What came before
    is kept in files, not in memory, and by default nothing is ever too late; ``within``
    (for example ``"60 days"``) leaves corrections as they are once they lie that far
    behind the newest rows.  A replayed batch adds the same rows again, which count once.
    """
    out = out_dir or new_output_dir(spark, "stream_check_corrections")
    upserts = table_stream(spark, tables_dir, LIST_CORRECTIONS, max_files_per_trigger).where(F.lower(F.trim("op")) == "upsert") \
        .select(F.lit(True).alias("correction"), F.col("change_id").alias("id"), "person_id", F.unix_micros("changed_at").alias("at"), F.col("final_worth").alias("worth"))
    valued = table_stream(spark, tables_dir, WORTH_UPDATES, max_files_per_trigger).where(F.col("final_worth").isNotNull()) \
        .select(F.lit(False).alias("correction"), F.col("update_id").alias("id"), "person_id", F.unix_micros("observed_at").alias("at"), F.col("final_worth").alias("worth"))

    def check(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out}/rows/batch_id={batch_id}")
        rows, new = spark.read.parquet(f"{out}/rows"), F.col("batch_id") == batch_id
        changes, readings = rows.where("correction"), rows.where("NOT correction")
        if within:
            newest = rows.where(~new).groupBy("correction").agg(F.max("at").alias("at"))
            limit = F.unix_micros(F.timestamp_micros(F.min("at")) - F.expr(f"INTERVAL '{within}'"))
            since = newest.agg(F.when(F.count("at") == 2, limit)).first()[0]
            changes = changes if since is None else changes.where(F.col("at") >= since)
        earlier = changes.where(~new)
        arrived = _in_reach(readings.where(new), earlier).select("person_id", "week").distinct()
        touched = arrived.join(_weeks_around(earlier), ["person_id", "week"]).select(F.col("change_id").alias("id")).distinct()
        checked = _readings_beside(changes.where(new).unionByName(earlier.join(touched, "id", "left_semi")).dropDuplicates(["id"]), readings)
        checked.write.mode("append").parquet(f"{out}/checked/batch_id={batch_id}")

    upserts.unionByName(valued).writeStream.foreachBatch(check).option("checkpointLocation", f"{out}/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    newest = F.max(F.struct("batch_id", "n_readings", "low_worth", "high_worth")).alias("r")
    matched = spark.read.parquet(f"{out}/checked").groupBy("change_id").agg(newest).select("change_id", "r.*")
    changes = spark.read.parquet(f"{out}/rows").where("correction") \
        .select(F.col("id").alias("change_id"), "person_id", F.timestamp_micros("at").alias("changed_at"), F.col("worth").alias("corrected_worth")).distinct()
    return changes.join(matched, "change_id", "left") \
        .select("change_id", "person_id", "changed_at", "corrected_worth", F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"), "low_worth", "high_worth")


CHECK_CORRECTIONS_SQL = """
WITH c AS (SELECT DISTINCT change_id, person_id, changed_at, final_worth FROM list_corrections WHERE lower(trim(op)) = 'upsert'),
r AS (SELECT DISTINCT update_id, person_id, observed_at, final_worth FROM worth_updates WHERE final_worth IS NOT NULL)
SELECT c.change_id, c.person_id, c.changed_at, c.final_worth AS corrected_worth, count(r.update_id)::BIGINT AS n_readings,
       min(r.final_worth) AS low_worth, max(r.final_worth) AS high_worth
FROM c LEFT JOIN r ON r.person_id = c.person_id AND r.observed_at BETWEEN c.changed_at - INTERVAL 7 DAY AND c.changed_at + INTERVAL 7 DAY
GROUP BY ALL
"""
