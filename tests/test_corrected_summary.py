"""The corrected sector summary equals a full recount, for any batches, reserves and restarts."""

from __future__ import annotations

import random

import pytest

from richlens.streaming.corrected_summary import CORRECTED_SECTOR_SUMMARY_SQL, stream_corrected_sector_summary
from tests.comparing import assert_same, duck


def test_matches_sql_on_odd_rows(spark, odd):
    assert_same(stream_corrected_sector_summary(spark, odd), duck(odd), CORRECTED_SECTOR_SUMMARY_SQL)


@pytest.mark.parametrize("reserve", [1, 3])
def test_random_corrections_equal_a_recount(spark, tmp_path, reserve):
    """Made-up corrections land in several files, before and after a restart."""
    draw = random.Random(reserve)
    person = lambda: (draw.choice([-5, 0, None, *range(1, 9)]), draw.choice(["Tech", "Food", "Ore", "", None]), draw.choice(["Ana", "Bo", "Cy", "", None]))
    tables = str(tmp_path / "tables")
    spark.createDataFrame([(k % 25, *person()) for k in range(40)], "person_id bigint, final_worth bigint, category string, person_name string") \
        .coalesce(1).write.parquet(f"{tables}/rich_list.parquet")

    def land(first: int, n: int) -> None:
        rows = [(first + k, draw.randrange(30), draw.choice(["upsert", " Delete", "UPSERT "]), draw.randrange(40), *person()) for k in range(n)]
        spark.createDataFrame(rows, "change_id bigint, person_id bigint, op string, at int, final_worth bigint, category string, person_name string") \
            .withColumnRenamed("at", "seconds").selectExpr("*", "timestamp_seconds(seconds) AS changed_at").drop("seconds") \
            .coalesce(1).write.mode("append").parquet(f"{tables}/list_corrections.parquet")

    expected = CORRECTED_SECTOR_SUMMARY_SQL
    for first in (0, 100):
        land(first, 12)
        land(first + 50, 12)
        got = stream_corrected_sector_summary(spark, tables, str(tmp_path / "out"), max_files_per_trigger=1, reserve=reserve)
        con = duck(str(tmp_path / "none"))
        for name in ("rich_list", "list_corrections"):
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet/*.parquet')")
        assert_same(got, con, expected)
