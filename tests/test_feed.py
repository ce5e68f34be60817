"""Feed jobs against DuckDB statements, plus the laws they promise."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from richlens.plans import feed
from tests.comparing import assert_same, duck, normalise

CASES = [
    (feed.dedupe_worth_updates, feed.DEDUPE_WORTH_UPDATES_SQL),
    (feed.latest_worth, feed.LATEST_WORTH_SQL),
    (feed.apply_worth_updates, feed.APPLY_WORTH_UPDATES_SQL),
    (feed.current_sector_summary, feed.CURRENT_SECTOR_SUMMARY_SQL),
    (feed.apply_list_corrections, feed.APPLY_LIST_CORRECTIONS_SQL),
    (feed.worth_history_intervals, feed.WORTH_HISTORY_INTERVALS_SQL),
    (feed.daily_close_worth, feed.DAILY_CLOSE_WORTH_SQL),
    (feed.daily_top_movers, feed.DAILY_TOP_MOVERS_SQL),
    (feed.late_updates, feed.LATE_UPDATES_SQL),
    (feed.feed_lag_summary, feed.FEED_LAG_SUMMARY_SQL),
    (feed.hourly_update_counts, feed.HOURLY_UPDATE_COUNTS_SQL),
    (feed.sector_worth_change, feed.SECTOR_WORTH_CHANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_applying_the_feed_twice_changes_nothing(spark, odd):
    people = spark.read.parquet(f"{odd}/rich_list.parquet")
    updates = spark.read.parquet(f"{odd}/worth_updates.parquet")
    once = feed.apply_worth_updates_of(people, updates)
    twice = feed.apply_worth_updates_of(once, updates)
    cols = ["person_id", "recorded_at", "final_worth", "worth_as_of"]
    assert sorted(map(tuple, once.select(cols).collect())) == sorted(map(tuple, twice.select(cols).collect()))


def test_corrections_rerun_is_stable(spark, odd):
    people = spark.read.parquet(f"{odd}/rich_list.parquet")
    corrections = spark.read.parquet(f"{odd}/list_corrections.parquet")
    once = feed.apply_list_corrections_of(people, corrections)
    twice = feed.apply_list_corrections_of(once, corrections)
    assert normalise(map(tuple, once.drop("origin").collect())) == normalise(map(tuple, twice.drop("origin").collect()))


def test_intervals_across_hour_buckets(spark):
    def t(h, m):
        return dt.datetime(2026, 1, 1, h, m)

    # made-up readings: equal worth across an hour boundary stays one interval
    rows = [(1, 7, t(0, 10), 5, "close", t(0, 11)), (2, 7, t(0, 50), 5, "close", t(0, 51)),
            (3, 7, t(1, 5), 5, "close", t(1, 6)), (4, 7, t(3, 0), 6, "close", t(3, 1)),
            (5, 7, t(3, 0), 8, "close", t(3, 2)), (6, 7, t(5, 0), 8, "close", t(5, 1)),
            (7, 7, t(6, 0), None, "close", t(6, 1)), (8, 7, t(7, 0), 5, "close", t(7, 1))]
    df = spark.createDataFrame(rows, "update_id bigint, person_id bigint, observed_at timestamp, final_worth bigint, "
                                     "feed string, ingested_at timestamp")
    got = sorted(tuple(r) for r in feed.worth_history_intervals_of(df).collect())
    assert got == sorted([(7, 5, t(0, 10), t(3, 0)), (7, 8, t(3, 0), t(7, 0)), (7, 5, t(7, 0), None)])


def intervals_one_by_one(rows):
    """Intervals from made-up (update_id, person_id, second, worth) by going through each person's readings in order."""
    latest = {}
    for _, person, at, worth in sorted((r for r in rows if None not in r), key=lambda r: r[0]):
        latest[person, at] = worth
    out = []
    for (person, at), worth in sorted(latest.items()):
        if out and out[-1][0] == person:
            if out[-1][1] == worth:
                continue
            out[-1][3] = at
        out.append([person, worth, at, None])
    return sorted(map(str, out))


@pytest.mark.parametrize("busy", [1, 2, 1000])
def test_intervals_of_busy_and_other_persons(spark, monkeypatch, busy):
    monkeypatch.setattr(feed, "BUSY_PERSONS", busy)
    draw = random.Random(busy)
    # made-up readings: person 1 has most of them, several an hour; some are of one instant, repeated, or lack a worth or person
    rows = [(k, draw.choice([1, 1, 1, 1, 1, 1, 2, 2, 3, 4, None]), draw.randrange(0, 90_000, 500), draw.choice([5, 5, 6, 7, None])) for k in range(400)]
    df = spark.createDataFrame(rows + rows[::7], "update_id bigint, person_id bigint, at bigint, final_worth bigint") \
        .withColumn("observed_at", F.timestamp_seconds("at"))
    got = feed.worth_history_intervals_of(df).select("person_id", "final_worth", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"))
    assert sorted(str(list(r)) for r in got.collect()) == intervals_one_by_one(rows)


def test_intervals_move_most_histories_once(spark, odd):
    plan = feed.worth_history_intervals_of(spark.read.parquet(f"{odd}/worth_updates.parquet"))._jdf.queryExecution().executedPlan().toString()
    whole_histories = plan.split(":- ")[1]
    assert whole_histories.count("Exchange") == 1 and "Join" not in plan


def test_merging_into_a_stored_version_is_stable(spark, odd):
    import os
    import tempfile
    root = tempfile.mkdtemp(prefix="richlens-merge-")
    first = feed.apply_worth_updates(spark, odd, out_dir=os.path.join(root, "v1"))
    second = feed.apply_worth_updates(spark, odd, out_dir=os.path.join(root, "v2"), stored_list=os.path.join(root, "v1"))
    assert normalise(map(tuple, first.collect())) == normalise(map(tuple, second.collect()))
    # Both merges work on each other's output, keep every column, and a rerun changes nothing.
    merges = {"worth": feed.apply_worth_updates, "corrections": feed.apply_list_corrections}
    for order in (["worth", "corrections"], ["corrections", "worth"]):
        stored = None
        for step in [*order, *order]:
            out = os.path.join(root, f"{order[0]}-{len(os.listdir(root))}")
            merges[step](spark, odd, out_dir=out, stored_list=stored)
            before, stored = stored, out
            if step == order[1]:
                rows = spark.read.parquet(out)
                assert {*spark.read.parquet(f"{odd}/rich_list.parquet").columns, "worth_as_of", "origin"} == set(rows.columns)
        again = os.path.join(root, f"{order[0]}-again")
        merges[order[0]](spark, odd, out_dir=again, stored_list=stored)
        columns = sorted(rows.columns)
        assert normalise(map(tuple, spark.read.parquet(again).select(columns).collect())) == normalise(map(tuple, rows.select(columns).collect()))


def test_an_older_feed_leaves_later_worth(spark):
    # made-up readings: a stored March worth, then a late February batch
    at = lambda month: dt.datetime(2026, month, 1)
    stored = spark.createDataFrame([(1, 50, at(1), at(3))], "person_id bigint, final_worth bigint, recorded_at timestamp, worth_as_of timestamp")
    older = spark.createDataFrame([(9, 1, at(2), 7, "close", at(4))], "update_id bigint, person_id bigint, observed_at timestamp, final_worth bigint, "
                                  "feed string, ingested_at timestamp")
    assert feed.apply_worth_updates_of(stored, older).select("final_worth", "worth_as_of").first() == (50, at(3))


def corrections_of(spark, *rows):
    """Made-up corrections: (change_id, person_id, op, day of March 2026, worth)."""
    return spark.createDataFrame(list(rows), "change_id bigint, person_id bigint, op string, day int, final_worth bigint").selectExpr(
        "change_id", "person_id", "op", "make_timestamp(2026, 3, day, 0, 0, 0) AS changed_at", "final_worth", "'Tech' AS category",
        "'Ana' AS person_name", "50 AS age", "'Peru' AS country", "1.0D AS cpi_country")


def test_older_corrections_change_nothing(spark):
    people = corrections_of(spark, (0, 1, "", 1, 100), (0, 2, "", 1, 100)).drop("change_id", "op").withColumnRenamed("changed_at", "recorded_at")
    first = feed.merge_list_corrections(people, corrections_of(spark, (5, 1, "upsert", 20, 300), (6, 2, "delete", 20, None)))
    older = corrections_of(spark, (1, 1, "upsert", 10, 200), (2, 2, "upsert", 10, 200), (4, 1, "upsert", 20, 250))
    again = feed.merge_list_corrections(first, older)
    assert [(r["person_id"], r["final_worth"]) for r in feed.listed(again).collect()] == [(1, 300)]
    later = feed.merge_list_corrections(again, corrections_of(spark, (7, 2, "upsert", 21, 400)))
    assert sorted((r["person_id"], r["final_worth"]) for r in feed.listed(later).collect()) == [(1, 300), (2, 400)]
