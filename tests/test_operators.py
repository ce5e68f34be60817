"""Building blocks and their edge cases, on small rows built here, plus plan checks."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from richlens.functions.csv import csv_fields, plain_fields
from richlens.functions.numbers import age_band, parse_number
from richlens.functions.text import decode_spaces, encode_spaces, strip_quoted_commas, words
from richlens.plans import feed, people, raw_lines, text
from richlens.sources.lines import read_lines, read_people_csv
from richlens.sources.reports import read_counts, read_sector_summary
from richlens.sources.sinks import format_country_report, format_sector_summary_report, write_key_value
from tests.comparing import normalise

# Made-up people in the published CSV layout: 25 fields, price index last.
EDGE_CSV = """id,finalWorth,category,personName,age,country,cpi_country
1,9000,Technology,Ada Stone,24,Norland,110.5
2,4000,Technology,Bo Reed,25,Norland,110.5
3,1003,Technology,"Cy Vale, Jr.",101,Estmark,
4,5000,Food & Beverage,Eli Moss,104,Estmark,
5,5000,Food & Beverage,Di Park,105,,
6,3000,Energy,Fay_Lin,,Sudland,98.25
7,2000,,Gus Hart,14,Sudland,98.25
8,1500,Energy,,15,Norland,110.5
"""


def _widen(line: str) -> str:
    head, _, last = line.rpartition(",")
    return head + "," * 19 + last


@pytest.fixture(scope="module")
def edge_dir():
    d = tempfile.mkdtemp(prefix="richlens-edge-")
    with open(os.path.join(d, "people.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(_widen(x) for x in EDGE_CSV.strip().splitlines()) + "\n")
    return d


@pytest.fixture(scope="module")
def edge_people(spark, edge_dir):
    return read_people_csv(spark, edge_dir)


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_csv_scan_types_and_quotes(edge_people):
    rows = {r["person_id"]: r for r in edge_people.collect()}
    assert len(rows) == 8
    assert rows[3]["person_name"] == "Cy Vale, Jr." and rows[3]["cpi_country"] is None
    assert rows[6]["age"] is None and rows[1]["cpi_country"] == 110.5


def test_edge_age_counts(edge_people):
    assert _rows(people.age_counts_of(edge_people)) == [(a, 1) for a in (14, 15, 24, 25, 101, 104, 105)]


def test_edge_strict_age_counts_lose_the_quoted_comma_row(spark, edge_dir):
    got = _rows(raw_lines.age_counts_strict_of(read_lines(spark, edge_dir)))
    assert got == [(a, 1) for a in ("104", "105", "14", "15", "24", "25")]


def test_edge_bands(edge_people):
    assert _rows(people.age_band_counts_of(edge_people)) == [("15-24", 2), ("25-34", 1), ("95-104", 2), ("Unknown", 2)]


def test_edge_category_and_country(edge_people):
    assert _rows(people.category_counts_of(edge_people)) == [("Energy", 2), ("Food & Beverage", 2), ("Technology", 3)]
    assert _rows(people.country_summary_of(edge_people)) == [
        ("Estmark", 0.0, 6003, 2), ("Norland", 110.5, 14500, 3), ("Sudland", 98.25, 5000, 2)]


def test_edge_sector_share(edge_people):
    got = [tuple(r) for r in people.sector_share_of(people.sector_summary_of(edge_people)).orderBy("idx").collect()]
    assert got == [
        (0, "Technology", 51.85720105173499, 3, 14003, 4667.0, "Ada Stone"),
        (1, "Food & Beverage", 37.03292226789616, 2, 10000, 5000.0, "Di Park"),
        (2, "Energy", 11.109876680368847, 1, 3000, 3000.0, "Fay_Lin"),
    ]


def _people(spark, rows):
    return spark.createDataFrame(rows, "person_id bigint, final_worth bigint, category string, person_name string, "
                                       "age int, country string, cpi_country double")


def test_truncated_mean_rounds_toward_zero(spark):
    df = _people(spark, [(1, -3, "S", "A", 30, "C", 1.0), (2, -4, "S", "B", 30, "C", 1.0)])
    assert _rows(people.sector_summary_of(df)) == [("S", 2, -7, -3.0, None)]


def test_merged_batches_keep_the_true_richest(spark):
    # made-up batches: {A: 10} and {B: 7, C: 6}
    parts = spark.createDataFrame([("S", 1, 10, 10, "A"), ("S", 2, 13, 7, "B"), ("T", 1, -1, None, None)],
                                  "category string, n bigint, total_worth bigint, max_worth bigint, top_person string")
    assert _rows(people.merge_sector_summaries_of(parts)) == [("S", 3, 23, 7.0, "A"), ("T", 1, -1, -1.0, None)]


def test_zero_total_gives_null_share_and_wide_sums(spark):
    df = _people(spark, [(1, 5, "S", "A", 1, "C", 1.0), (2, -5, "T", "B", 1, "C", 1.0)])
    assert [r["pct"] for r in people.sector_share_of(people.sector_summary_of(df)).collect()] == [None, None]
    big = _people(spark, [(1, 2_000_000_000, "S", "A", 1, "C", 1.0), (2, 2_000_000_000, "S", "B", 1, "C", 1.0)])
    row = people.sector_share_of(people.sector_summary_of(big)).first()
    assert (row["total_worth"], row["pct"]) == (4_000_000_000, 100.0)


def test_first_cpi_is_the_least_person(spark):
    df = _people(spark, [(2, 1, "S", "B", 1, "C", 99.0), (1, 1, "S", "A", 1, "C", None)])
    assert _rows(people.country_summary_of(df)) == [("C", 0.0, 2, 2)]


def test_field_splitting(spark):
    df = spark.createDataFrame([('"A ""B"", C",x',), ("a,b,,",), ('a,"b,c',), ("",)], "v string")
    got = [r[0] for r in df.select(csv_fields("v")).collect()]
    assert got[0] == ['A "B", C', "x"]
    assert got[2] == ["a", "b,c"]
    assert got[3] == [None]
    plain = [r[0] for r in df.select(plain_fields("v")).collect()]
    assert plain[1] == ["a", "b"] and plain[3] == [""]
    assert df.select(F.get(plain_fields("v"), 4)).first()[0] is None
    assert [r[0] for r in df.select(strip_quoted_commas("v")).collect()][2] == 'a,"bc'


def test_number_parsing_fails_or_nulls(spark):
    df = spark.createDataFrame([("12.0",), ("x",), (" 12",), ("",)], "t string")
    assert [r[0] for r in df.select(parse_number("t", "bigint", on_error="null")).collect()] == [None, None, 12, None]
    with pytest.raises(PySparkException):
        df.select(parse_number("t", "bigint")).collect()


def test_ages_07_and_7(spark):
    lines = spark.createDataFrame([("1,1,S,A,07,C",), ("2,1,S,B,7,C",)], "value string")
    assert _rows(raw_lines.age_counts_strict_of(lines)) == [("07", 1), ("7", 1)]


def test_age_band_edges(spark):
    df = spark.createDataFrame([(a,) for a in (14, 15, 24, 25, 104, 105, -3)] + [(None,)], "a int")
    assert [r[0] for r in df.select(age_band("a")).collect()] == [
        "Unknown", "15-24", "15-24", "25-34", "95-104", "Unknown", "Unknown", None]


def test_words_and_encodings(spark):
    df = spark.createDataFrame([("a\x0bb  c\u00a0d",)], "t string")
    assert df.select(words("t")).first()[0] == ["a\x0bb", "c\u00a0d"]
    assert df.select(encode_spaces("t")).first()[0] == "a_b__c\u00a0d"
    assert df.select(decode_spaces(F.lit("A_B"))).first()[0] == "A B"


def test_reports_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="richlens-rt-"), "r")
    counts = spark.createDataFrame([(24, 3), (101, 1)], "age int, n bigint")
    write_key_value(counts, out + "/ages", key="age", value="n")
    assert _rows(read_counts(spark, out + "/ages")) == [(24, 3), (101, 1)]
    summary = spark.createDataFrame([("Food & Bev", 2, 10, 5.0, "Di  Park"), ("Energy", 1, -1, -1.0, None)],
                                    "category string, n bigint, total_worth bigint, avg_worth double, top_person string")
    write_key_value(format_sector_summary_report(summary), out + "/sectors")
    assert _rows(read_sector_summary(spark, out + "/sectors")) == [
        ("Energy", 1, -1, -1.0, ""), ("Food & Bev", 2, 10, 5.0, "Di  Park")]
    # made-up country with leading spaces and a quote, written unchanged
    country = spark.createDataFrame([('  "Odd" land', 1.5, 7, 2)], "country string, cpi double, total_worth bigint, n bigint")
    write_key_value(format_country_report(country), out + "/countries")
    text_out = "".join(open(os.path.join(out + "/countries", p), encoding="utf-8").read()
                       for p in os.listdir(out + "/countries") if p.startswith("part-"))
    assert text_out == '  "Odd" land\t1.5 7 2\n'


def test_empty_inputs_keep_schemas(spark):
    empty = _people(spark, []).withColumn("self_made", F.lit(None).cast("boolean"))
    assert people.sector_share_of(people.sector_summary_of(empty)).columns == [
        "idx", "category", "pct", "n", "total_worth", "avg_worth", "top_person"]
    assert people.sector_share_of(people.sector_summary_of(empty)).count() == 0
    notes = spark.createDataFrame([], "note_id bigint, body string")
    assert text.word_count_of(notes).count() == 0


def test_repartitioning_changes_nothing(spark, sf):
    df = spark.read.parquet(f"{sf}/rich_list.parquet")
    assert _rows(people.sector_summary_of(df)) == _rows(people.sector_summary_of(df.repartition(7, "person_id")))
    bands = sum(r["n"] for r in people.age_band_counts_of(df).collect())
    assert bands == sum(r["n"] for r in people.age_counts_of(df).collect())
    shares = people.sector_share_of(people.sector_summary_of(df)).agg(F.sum("pct")).first()[0]
    assert abs(shares - 100.0) < 1e-9


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_aggregate_before_exchanging(spark, sf):
    for job in [people.age_counts, people.age_band_counts, people.category_counts, people.country_summary,
                people.sector_summary, people.sector_share, text.word_count, raw_lines.age_counts_strict]:
        plan = _plan(job(spark, sf))
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
        first_exchange = plan.rfind("Exchange")
        assert "SinglePartition" not in plan[first_exchange:], job.__name__
        assert "Aggregate" in plan[first_exchange:], job.__name__


def test_share_windows_only_see_summaries(spark, sf):
    df = people.share_of_total_worth(spark, sf)
    plan = _plan(df)
    assert "Window" not in plan
    assert df.count() == spark.read.parquet(f"{sf}/rich_list.parquet").where("final_worth is not null").count()


def test_scans_read_only_needed_columns_with_pushed_filters(spark, sf):
    plan = _plan(people.sector_summary(spark, sf))
    read_schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert read_schema.startswith("ReadSchema: struct<final_worth:bigint,category:string,person_name:string>")
    assert "PushedFilters: [IsNotNull(category), Not(EqualTo(category,))" in plan
    feed_plan = _plan(feed.latest_worth(spark, sf))
    assert "PushedFilters: [IsNotNull(final_worth)]" in feed_plan
    assert "ingested_at" not in feed_plan[feed_plan.index("ReadSchema: "):].split("\n")[0]


def test_one_row_per_key_operators(spark):
    from richlens.operators.dedupe import distinct_by_key, first_row_per_key, latest_per_key
    # made-up readings: key 1 has a tie on time broken by id, key 2 one row repeated
    df = spark.createDataFrame([(1, 10, 5, "a"), (1, 10, 7, "b"), (1, 9, 9, "c"), (2, 3, 1, "d"), (2, 3, 1, "d")],
                               "k int, t int, id int, v string")
    assert _rows(latest_per_key(df, ["k"], ["t", "id"])) == [(1, 10, 7, "b"), (2, 3, 1, "d")]
    assert _rows(first_row_per_key(df, ["k"], [F.col("t"), F.col("id")])) == [(1, 9, 9, "c"), (2, 3, 1, "d")]
    assert _rows(distinct_by_key(df, ["k", "id"])) == [(1, 9, 9, "c"), (1, 10, 5, "a"), (1, 10, 7, "b"), (2, 3, 1, "d")]
