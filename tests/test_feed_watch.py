"""Watching the feed: the same results as in one go, for any batches and after a restart."""

from __future__ import annotations

import random

import numpy as np
import pytest

from richlens.streaming import feed_watch
from tests.comparing import assert_same, duck

JOBS = [
    (feed_watch.stream_fast_moves, feed_watch.FAST_MOVES_SQL),
    (feed_watch.stream_check_corrections, feed_watch.CHECK_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql_on_the_feed(spark, tiny, job, sql):
    assert_same(job(spark, tiny), duck(tiny), sql)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_batches_and_restarts_change_nothing(spark, tmp_path, job, sql):
    """Made-up readings and corrections of two weeks land in mixed order, in two runs."""
    draw, tables = random.Random(8), str(tmp_path / "tables")
    readings = [(k % 260, k % 260 % 3, k % 260 * 7919 % 1_209_600, (k % 260 * 31) % 40 - 5 if k % 9 else None) for k in range(300)]
    changes = [(k % 28, k % 28 % 4, "delete" if k % 28 % 5 == 0 else " Upsert", k % 28 * 50_000, k % 28) for k in range(30)]
    readings = [r for r in readings if r[3] is not None]
    draw.shuffle(readings)
    draw.shuffle(changes)
    for half in (0, 1):
        for part in (0, 1):
            spark.createDataFrame(readings[half * 2 + part :: 4], "update_id bigint, person_id bigint, s int, final_worth bigint") \
                .selectExpr("update_id", "person_id", "timestamp_seconds(1767225600 + s) AS observed_at", "final_worth").coalesce(1) \
                .write.mode("append").parquet(f"{tables}/worth_updates.parquet")
            spark.createDataFrame(changes[half * 2 + part :: 4], "change_id bigint, person_id bigint, op string, s int, final_worth bigint") \
                .selectExpr("change_id", "person_id", "op", "timestamp_seconds(1767225600 + s) AS changed_at", "final_worth").coalesce(1) \
                .write.mode("append").parquet(f"{tables}/list_corrections.parquet")
        got = job(spark, tables, str(tmp_path / "out"), max_files_per_trigger=1)
        con = duck(str(tmp_path / "none"))
        for name in ("worth_updates", "list_corrections"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet/*.parquet')")
        assert_same(got, con, sql)


def test_corrections_are_checked_without_state_in_memory(spark, tmp_path):
    """Made-up readings of one person on days 0 and 100, then on days 1 and 99; corrections on days 0 and 100."""
    def land(name, rows, columns):
        spark.createDataFrame(rows, "id bigint, day int").selectExpr(*columns).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    def check(folder, **options):
        rows = feed_watch.stream_check_corrections(spark, str(tmp_path), str(tmp_path / folder), **options).collect()
        return {r["change_id"]: (r["n_readings"], r["low_worth"], r["high_worth"]) for r in rows}

    reading = ["id AS update_id", "7L AS person_id", "timestamp_seconds(1767225600 + day * 86400) AS observed_at", "id AS final_worth"]
    change = ["id AS change_id", "7L AS person_id", "'upsert' AS op", "timestamp_seconds(1767225600 + day * 86400) AS changed_at", "id AS final_worth"]
    land("worth_updates", [(1, 0), (2, 100)], reading)
    land("list_corrections", [(1, 0), (2, 100)], change)
    assert check("all") == check("recent", within="60 days") == {1: (1, 1, 1), 2: (1, 2, 2)}
    land("worth_updates", [(3, 1), (4, 99)], reading)
    assert check("all") == {1: (2, 1, 3), 2: (2, 2, 4)}
    assert check("recent", within="60 days") == {1: (1, 1, 1), 2: (2, 2, 4)}
    assert (tmp_path / "all/checkpoint").exists() and not (tmp_path / "all/checkpoint/state").exists()


def test_moves_equal_all_pairs():
    draw = random.Random(1)
    for _ in range(60):
        rows = sorted((draw.randrange(0, 60) * feed_watch.MICROS_PER_DAY // 20, draw.randrange(-4, 30)) for _ in range(draw.randint(1, 40)))
        expected = [any(0 <= a - b <= feed_watch.MICROS_PER_DAY and 4 * abs(x - y) > abs(y) for b, y in rows) for a, x in rows]
        assert feed_watch.moved(*map(np.array, zip(*rows))).tolist() == expected
