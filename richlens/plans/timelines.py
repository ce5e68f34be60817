"""Jobs over each person's worth through time: what was in force when, bursts of
revaluations, lasting levels, monthly rankings and how many persons were valued.

One person can hold a tenth of all readings.  Readings are therefore brought down
to one row per person and hour, day or month before anything looks at a person's
whole history, so no task ever holds more than a person's calendar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from richlens.functions.time import MICROS_PER_HOUR, lag_micros, utc_day, utc_hour
from richlens.operators.asof import as_of_join
from richlens.operators.dedupe import distinct_by_key
from richlens.operators.windows import with_parallel_row_index
from richlens.plans.feed import daily_close_worth_of
from richlens.session import new_output_dir
from richlens.sources.sinks import write_table
from richlens.sources.tables import RICH_LIST, WORTH_UPDATES, read_table

# Sketches keep up to 2^14 hashed ids: a standard error of 0.8 percent, and exact counts below that.
SKETCH_SIZE = 14
# Readings that one task groups and sorts, which takes less than 300 MB.
READINGS_PER_TASK = 250_000
# Closes, of whole series, that are cut into levels together: a few MB of numbers.
CLOSES_AT_ONCE = 1 << 16


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WORTH_UPDATES)


def _valued(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("final_worth").isNotNull())


# ---------------------------------------------------------------- the worth in force when a row was compiled


def worth_when_listed_of(people: DataFrame, feed: DataFrame) -> DataFrame:
    """Each list row with the person's reading in force when it was compiled, null without one."""
    rows = people.select("person_id", "recorded_at", F.col("final_worth").alias("listed_worth"))
    readings = _valued(feed).select("person_id", "observed_at", "update_id", F.col("final_worth").alias("feed_worth"))
    return as_of_join(rows, readings, "person_id", "recorded_at", "observed_at", ["update_id"], ["feed_worth", "observed_at"])


def worth_when_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each list row the feed's worth at the time it was compiled, to check listed figures."""
    return worth_when_listed_of(read_table(spark, tables_dir, RICH_LIST), _feed(spark, tables_dir))


WORTH_WHEN_LISTED_SQL = """
WITH f AS (SELECT person_id, observed_at, arg_max(final_worth, update_id) AS final_worth
           FROM worth_updates WHERE final_worth IS NOT NULL GROUP BY person_id, observed_at)
SELECT r.person_id, r.recorded_at, r.final_worth AS listed_worth, f.final_worth AS feed_worth, f.observed_at
FROM rich_list r ASOF LEFT JOIN f ON r.person_id = f.person_id AND r.recorded_at >= f.observed_at
"""


# ---------------------------------------------------------------- bursts of revaluations


def revaluation_bursts_of(feed: DataFrame) -> DataFrame:
    """Runs of at least two readings of a person, each less than an hour after the one before.

    Readings of one clock hour always belong together, so each hour is summed up
    first and only hours are chained per person.  Redeliveries share their hour.
    The number of tasks follows the number of readings: compressed they are so
    small that Spark would give one task too many to hold.
    """
    tasks = feed.count() // READINGS_PER_TASK + 1
    readings = _valued(feed).select("update_id", "person_id", "observed_at", "final_worth", utc_hour("observed_at").alias("hour"))
    once = distinct_by_key(readings.repartition(tasks, "person_id", "hour"), ["person_id", "hour", "update_id"])
    hours = once.groupBy("person_id", "hour").agg(
        F.min("observed_at").alias("first"), F.max("observed_at").alias("last"), F.count(F.lit(1)).alias("n"),
        F.min("final_worth").alias("low"), F.max("final_worth").alias("high")).repartition(tasks, "person_id")
    by_hour = Window.partitionBy("person_id").orderBy("hour")
    apart = F.coalesce(lag_micros(F.col("first"), F.lag("last").over(by_hour)) >= MICROS_PER_HOUR, F.lit(True))
    chained = hours.withColumn("apart", apart.cast("int")).withColumn("burst", F.sum("apart").over(by_hour))
    return chained.groupBy("person_id", "burst").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("n_updates"),
        F.min("low").alias("low_worth"), F.max("high").alias("high_worth")).where("n_updates > 1").drop("burst")


def revaluation_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times when one person's worth was revised again and again at short intervals."""
    return revaluation_bursts_of(_feed(spark, tables_dir))


REVALUATION_BURSTS_SQL = """
WITH r AS (SELECT DISTINCT update_id, person_id, observed_at, final_worth FROM worth_updates WHERE final_worth IS NOT NULL),
g AS (SELECT *, coalesce(epoch_us(observed_at) - epoch_us(lag(observed_at) OVER p) >= 3600000000, true) AS apart
      FROM r WINDOW p AS (PARTITION BY person_id ORDER BY observed_at, update_id)),
b AS (SELECT *, sum(apart::INTEGER) OVER (PARTITION BY person_id ORDER BY observed_at, update_id) AS burst FROM g)
SELECT person_id, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*)::BIGINT AS n_updates,
       min(final_worth) AS low_worth, max(final_worth) AS high_worth
FROM b GROUP BY person_id, burst HAVING count(*) > 1
"""


# ---------------------------------------------------------------- the richest month by month


def monthly_ranks_of(feed: DataFrame) -> DataFrame:
    """(month, person_id, final_worth, rank): every person with a reading by the month's end,
    by last known worth.  Ranks are counted by ranges of the order, never in one task."""
    month = F.trunc(utc_day("observed_at"), "month")
    closes = _valued(feed).groupBy("person_id", month.alias("month")) \
        .agg(F.max(F.struct("observed_at", "update_id", "final_worth"))["final_worth"].alias("final_worth"))
    last_month = _valued(feed).agg(F.trunc(utc_day(F.max("observed_at")), "month")).scalar()
    until = F.coalesce(F.add_months(F.lead("month").over(Window.partitionBy("person_id").orderBy("month")), -1), last_month)
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    known = closes.withColumn("until", until).select(months.alias("month"), "person_id", "final_worth")
    placed = with_parallel_row_index(known, [F.col("month").asc(), F.col("final_worth").desc(), F.col("person_id").asc()])
    firsts = placed.groupBy("month").agg(F.min("idx").alias("_first"))
    return placed.join(F.broadcast(firsts), "month").select("month", "person_id", "final_worth", (F.col("idx") - F.col("_first") + 1).cast("int").alias("rank"))


def monthly_top_100_of(feed: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` richest of each month with their rank among all persons in the month before."""
    ranks = monthly_ranks_of(feed)
    top = ranks.where(F.col("rank") <= k)
    before = ranks.select(F.add_months("month", 1).alias("month"), "person_id", F.col("rank").alias("prev_rank"))
    return top.join(before, ["month", "person_id"], "left").select("month", "rank", "person_id", "final_worth", "prev_rank")


def monthly_top_100(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 richest persons of each month: who climbed, fell or entered."""
    return monthly_top_100_of(_feed(spark, tables_dir))


MONTHLY_TOP_100_SQL = """
WITH f AS (SELECT *, date_trunc('month', timezone('UTC', observed_at))::DATE AS month FROM worth_updates WHERE final_worth IS NOT NULL),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM f),
w AS (SELECT m.month, f.person_id, arg_max(f.final_worth, (f.observed_at, f.update_id)) AS final_worth
      FROM months m JOIN f ON f.month <= m.month GROUP BY m.month, f.person_id),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY final_worth DESC, person_id)::INTEGER AS rank FROM w)
SELECT r.month, r.rank, r.person_id, r.final_worth, p.rank AS prev_rank
FROM r LEFT JOIN r p ON p.person_id = r.person_id AND p.month + INTERVAL 1 MONTH = r.month WHERE r.rank <= 100
"""


# ---------------------------------------------------------------- how many persons were valued


def daily_person_sketches_of(feed: DataFrame) -> DataFrame:
    """(day, persons): a sketch of the persons valued on each UTC day, small whatever their number."""
    return feed.groupBy(utc_day("observed_at").alias("day")).agg(F.theta_sketch_agg("person_id", SKETCH_SIZE).alias("persons"))


def monthly_persons_of_sketches(sketches: DataFrame) -> DataFrame:
    """Per month, from daily sketches alone: persons valued in it, those of them also valued
    in the calendar month before, and persons valued so far."""
    months = sketches.groupBy(F.trunc("day", "month").alias("month")).agg(F.theta_union_agg("persons", SKETCH_SIZE).alias("sketch"))
    # one row per month
    so_far = months.withColumn("so_far", F.theta_union_agg("sketch", SKETCH_SIZE).over(Window.orderBy("month")))
    before = months.select(F.add_months("month", 1).alias("month"), F.col("sketch").alias("before"))
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return so_far.join(before, "month", "left").select(
        "month", size("sketch").alias("persons"), F.coalesce(size(F.theta_intersection("sketch", "before")), F.lit(0.0)).alias("returning"),
        size("so_far").alias("persons_so_far"))


def monthly_valued_persons(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """About how many distinct persons were revalued in each month, again after the month before, and so far.

    The daily sketches are written as a table; later questions about any span of
    days need that table only, and new days are added without rereading old ones.
    """
    out = out_dir or new_output_dir(spark, "daily_person_sketches")
    write_table(daily_person_sketches_of(_feed(spark, tables_dir)), out)
    return monthly_persons_of_sketches(spark.read.parquet(out))


# ---------------------------------------------------------------- lasting levels


def level_starts(closes: np.ndarray, bounds: np.ndarray | None = None) -> list[int]:
    """Where the levels begin of one series, or of many that lie between ``bounds`` one after the other.

    The levels of a series minimise their squared deviations plus, for each, three times the
    variance of single steps times the logarithm of the length.  Equal sums go to
    fewer levels, then to the earliest shifts.  Working from the end, a later cut
    is dropped once it costs more than the best without a further level: it can
    never win for a longer series.  All series take each step back from their ends together.
    """
    bounds = np.array([0, len(closes)]) if bounds is None else bounds
    firsts, lengths, every = bounds[:-1], np.diff(bounds), np.arange(len(bounds) - 1)
    owner = np.repeat(every, lengths)
    ranked = closes[np.lexsort((closes, owner))].astype(np.float64)
    values = closes - ((ranked[firsts + (lengths - 1) // 2] + ranked[firsts + lengths // 2]) / 2)[owner]
    steps = np.square(np.diff(values, prepend=0.0))
    steps[firsts] = 0
    penalty = 3 * np.add.reduceat(steps, firsts) / (2 * np.maximum(lengths - 1, 1)) * np.log(lengths)
    near = 1e-12 * np.add.reduceat(values**2, firsts) + 1e-9

    # Each series has one place more than closes: the end, from which sums and costs grow.
    places, last = np.arange(len(closes)) + owner, bounds[1:] + every
    size = len(closes) + len(every)
    sums, squares, best = np.zeros(size), np.zeros(size), np.zeros(size)
    sums[places], squares[places] = values, values**2
    levels, following = np.zeros(size, np.int64), np.zeros(size, np.int64)
    series, ends, of = every, last, every
    for back in range(1, lengths.max() + 1):
        series = series[lengths[series] >= back]
        start = last - back
        at = start[series]
        sums[at] += sums[at + 1]
        squares[at] += squares[at + 1]
        open_cuts = lengths[of] >= back
        ends, of = ends[open_cuts], of[open_cuts]
        begin = start[of]
        cost = squares[begin] - squares[ends] - (sums[begin] - sums[ends]) ** 2 / (ends - begin) + best[ends]
        least = np.full(len(last), np.inf)
        np.minimum.at(least, of, cost)
        equal = cost <= (least + near)[of]
        fewest = np.full(len(last), np.iinfo(np.int64).max)
        np.minimum.at(fewest, of[equal], levels[ends[equal]] * size + ends[equal])
        following[at] = fewest[series] % size
        levels[at], best[at] = fewest[series] // size + 1, (least + penalty)[series]
        useful = cost <= (least + penalty + near)[of]
        ends, of = np.append(ends[useful], at), np.append(of[useful], series)

    begins, at, of = np.zeros(size, bool), firsts + every, every
    while len(at):
        begins[at] = True
        inside = following[at] < last[of]
        at, of = following[at[inside]], of[inside]
    return np.flatnonzero(begins[places]).tolist()


def worth_level_shifts_of(feed: DataFrame) -> DataFrame:
    """(person_id, from_day, to_day, n_days, mean_worth): each person's closes cut into lasting levels."""
    closes = daily_close_worth_of(feed).groupBy("person_id").agg(F.array_sort(F.collect_list(F.struct("day", "final_worth"))).alias("closes"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series, bounds = batch.column(1).flatten(), batch.column(1).offsets.to_numpy().astype(np.int64)
            bounds = bounds - bounds[0]
            days, worths = series.field(0), series.field(1).to_numpy()
            row = 0
            while row < len(batch):
                stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CLOSES_AT_ONCE, "right")) - 1)
                first, after = bounds[row], bounds[stop]
                starts = first + np.array(level_starts(worths[first:after], bounds[row : stop + 1] - first))
                counts = np.diff(starts, append=after)
                persons = np.searchsorted(bounds, starts, "right") - 1
                means = np.add.reduceat(worths[first:after].astype(np.float64), starts - first) / counts
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(persons)), days.take(pa.array(starts)), days.take(pa.array(starts + counts - 1)),
                     pa.array(counts), pa.array(means)], ["person_id", "from_day", "to_day", "n_days", "mean_worth"])
                row = stop

    return closes.mapInArrow(cut, "person_id bigint, from_day date, to_day date, n_days bigint, mean_worth double")


def worth_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each person's worth moved to a lasting new level."""
    return worth_level_shifts_of(_feed(spark, tables_dir))
