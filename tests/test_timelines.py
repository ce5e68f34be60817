"""Jobs over worth through time against SQL, brute force and small cases worked out by hand."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from richlens.operators.asof import as_of_join
from richlens.plans import timelines
from tests.comparing import assert_same, duck

QUERIES = [
    (timelines.worth_when_listed, timelines.WORTH_WHEN_LISTED_SQL),
    (timelines.revaluation_bursts, timelines.REVALUATION_BURSTS_SQL),
    (timelines.monthly_top_100, timelines.MONTHLY_TOP_100_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    assert_same(query(spark, folder), duck(folder), sql)


def test_as_of_join_equals_brute_force(spark):
    draw = random.Random(2)
    # made-up times in seconds, many in one hour, with ties and null keys
    events = [(draw.choice([1, 1, 1, 2, 3, None]), draw.randrange(0, 20000, 100), k, draw.choice([None, k])) for k in range(150)]
    rows = [(draw.choice([1, 1, 2, 4, None]), draw.choice([None, *range(0, 25000, 100)]), k % 90) for k in range(150)]
    e = spark.createDataFrame(events, "key int, at int, id int, value int").selectExpr("key", "timestamp_seconds(at) AS event_at", "id", "value")
    r = spark.createDataFrame(rows, "key int, t int, name int").selectExpr("key", "timestamp_seconds(t) AS row_at", "name", "t")
    got = sorted((x["key"] or 0, x["t"] or 0, x["name"], str(x["id"]), str(x["value"])) for x in as_of_join(
        r, e, "key", "row_at", "event_at", ["id"], ["id", "value"]).collect())
    expected = []
    for key, t, name in rows:
        known = [x for x in events if key is not None and t is not None and x[0] == key and x[1] <= t]
        best = max(known, key=lambda x: x[1:3], default=(None,) * 4)
        expected.append((key or 0, t or 0, name, str(best[2]), str(best[3])))
    assert got == sorted(expected)


def test_bursts_end_after_a_whole_hour(spark):
    times = ["10:59:30", "11:00:00", "11:59:59.999999", "12:59:59.999999", "13:30:00"]
    feed = spark.createDataFrame([(k, 1, t, 10 * k) for k, t in enumerate(times)], "update_id int, person_id int, t string, final_worth int") \
        .selectExpr("update_id", "person_id", "to_timestamp('2026-01-01 ' || t) AS observed_at", "final_worth")
    got = sorted(timelines.revaluation_bursts_of(feed.union(feed)).collect())
    assert [(r["n_updates"], r["low_worth"], r["high_worth"]) for r in got] == [(3, 0, 20), (2, 30, 40)]


def test_person_sketches_stay_within_their_bound(spark, sf):
    exact = duck(sf).execute("""
        WITH p AS (SELECT DISTINCT date_trunc('month', timezone('UTC', observed_at))::DATE AS month, person_id FROM worth_updates)
        SELECT month, count(*), count(*) FILTER (WHERE (month - INTERVAL 1 MONTH)::DATE IN (SELECT q.month FROM p q WHERE q.person_id = p.person_id)),
               (SELECT count(DISTINCT person_id) FROM p o WHERE o.month <= p.month),
               (SELECT count(DISTINCT person_id) FROM p o WHERE o.month IN (p.month, (p.month - INTERVAL 1 MONTH)::DATE))
        FROM p GROUP BY month""").fetchall()
    got = {r["month"]: r for r in timelines.monthly_valued_persons(spark, sf).collect()}
    assert len(got) == len(exact)
    for month, persons, returning, so_far, either in exact:
        r = got[month]
        assert abs(r["persons"] - persons) <= 0.05 * persons and abs(r["persons_so_far"] - so_far) <= 0.05 * so_far
        assert abs(r["returning"] - returning) <= 0.05 * either


def test_sketches_of_many_persons(spark):
    feed = spark.range(300_000).selectExpr("id % 100000 AS person_id", "timestamp_seconds(1767225600 + (id div 100000) * 86400 * 31 + (id % 100000) % 5) AS observed_at") \
        .where("person_id < 60000 OR observed_at >= TIMESTAMP'2026-02-01 00:00:00Z'")
    rows = sorted(timelines.monthly_persons_of_sketches(timelines.daily_person_sketches_of(feed)).collect())
    for r, (persons, returning, so_far) in zip(rows, [(60_000, 0, 60_000), (100_000, 60_000, 100_000), (100_000, 100_000, 100_000)]):
        assert abs(r["persons"] - persons) < 0.05 * persons and abs(r["persons_so_far"] - so_far) < 0.05 * so_far and abs(r["returning"] - returning) <= 5000


def all_cuts(closes):
    """The best levels by trying every way to cut a short series."""
    n = len(closes)
    penalty = 3 * sum((a - b) ** 2 for a, b in zip(closes, closes[1:])) / (2 * max(n - 1, 1)) * math.log(n)
    options = []
    for mask in range(1 << n - 1):
        starts = [0, *[k + 1 for k in range(n - 1) if mask >> k & 1]]
        parts = [closes[a:b] for a, b in zip(starts, [*starts[1:], n])]
        cost = sum(sum(x * x for x in p) - sum(p) ** 2 / len(p) for p in parts) + penalty * len(parts)
        options.append((round(cost, 6), len(starts), starts))
    return min(options)[2]


def test_levels_equal_all_cuts():
    draw = random.Random(3)
    for _ in range(150):
        level, closes = 100, []
        for _ in range(draw.randint(1, 11)):
            level = draw.choice([level, level, 100, 200, 5000])
            closes.append(level + draw.choice([0, 0, 1, -3]))
        assert timelines.level_starts(np.array(closes)) == all_cuts(closes), closes


def test_levels_of_many_series_at_once():
    draw = random.Random(4)
    # made up: lengths from one close on, equal closes, and worths of very different size side by side
    many = [[draw.choice([1, 10**9]) * draw.choice([7, 7, 8, 3000]) for _ in range(draw.randint(1, 9))] for _ in range(200)]
    bounds = np.cumsum([0, *map(len, many)])
    expected = [int(first) + start for first, closes in zip(bounds, many) for start in timelines.level_starts(np.array(closes))]
    assert timelines.level_starts(np.concatenate(many), bounds) == expected


def test_levels_do_not_depend_on_how_many_series_are_cut_at_once(spark, odd, monkeypatch):
    rows = lambda: sorted(map(tuple, timelines.worth_level_shifts(spark, odd).collect()))
    together = rows()
    monkeypatch.setattr(timelines, "CLOSES_AT_ONCE", 5)
    assert rows() == together


def test_each_close_lies_in_one_level(spark, odd):
    closes = defaultdict(list)
    for r in timelines.daily_close_worth_of(spark.read.parquet(f"{odd}/worth_updates.parquet")).collect():
        closes[r["person_id"]].append((r["day"], r["final_worth"]))
    rows = timelines.worth_level_shifts(spark, odd).collect()
    assert sum(r["n_days"] for r in rows) == sum(map(len, closes.values()))
    for r in rows:
        own = [worth for day, worth in closes[r["person_id"]] if r["from_day"] <= day <= r["to_day"]]
        assert len(own) == r["n_days"] and math.isclose(sum(own) / len(own), r["mean_worth"], abs_tol=1e-9)


def test_bursts_take_more_tasks_for_more_readings(spark, monkeypatch):
    monkeypatch.setattr(timelines, "READINGS_PER_TASK", 50)
    # made up: 500 persons with two readings a minute apart, each delivered twice
    feed = spark.range(2000).selectExpr("id % 1000 AS update_id", "id % 500 AS person_id", "id % 1000 AS final_worth",
                                        "timestamp_seconds(1767225600 + id % 1000 div 500 * 60) AS observed_at")
    rows = timelines.revaluation_bursts_of(feed).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r["person_id"], r["n_updates"], r["low_worth"], r["high_worth"]) for r in rows) == [(k, 2, k, k + 500) for k in range(500)]
    assert max(Counter(r["task"] for r in rows).values()) <= 50
