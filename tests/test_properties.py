"""Property tests: the column expressions agree with plain character-by-character
Python versions on random lines built from quotes, commas, spaces and letters.
Each generated batch of lines is checked in one Spark job."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from richlens.functions.csv import csv_fields, has_unclosed_quote, plain_fields
from richlens.functions.text import split_whitespace, strip_quoted_commas, words
from tests import brute

LINE = st.text(alphabet=st.sampled_from(list('ab,"  \t\r\x0b\xa0')), max_size=24)
BATCH = st.lists(LINE, min_size=1, max_size=150)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, lines):
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")


@SETTINGS
@given(lines=BATCH)
def test_quote_aware_fields(spark, lines):
    rows = _df(spark, lines).select("i", csv_fields("v").alias("f"), has_unclosed_quote("v").alias("u")).collect()
    for r in rows:
        fields, open_quote = brute.csv_split(lines[r["i"]])
        assert (list(r["f"]), r["u"]) == (fields, open_quote), repr(lines[r["i"]])


@SETTINGS
@given(lines=BATCH)
def test_plain_fields_and_quoted_commas(spark, lines):
    rows = _df(spark, lines).select("i", plain_fields("v").alias("f"), strip_quoted_commas("v").alias("s")).collect()
    for r in rows:
        line = lines[r["i"]]
        expected = line.rstrip(",").split(",")
        assert list(r["f"]) == expected, repr(line)
        assert r["s"] == brute.strip_quoted_commas(line), repr(line)


@SETTINGS
@given(lines=BATCH)
def test_words_and_whitespace_fields(spark, lines):
    rows = _df(spark, lines).select("i", words("v").alias("w"), split_whitespace("v").alias("ws")).collect()
    for r in rows:
        line = lines[r["i"]]
        assert list(r["w"]) == re.findall(r"[^ \t\n\r\f]+", line), repr(line)
        assert list(r["ws"]) == brute.java_split_ws(line), repr(line)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(min_value=0, max_value=10_000), batches=st.integers(min_value=1, max_value=7))
def test_merged_batches_equal_one_pass(spark, odd, seed, batches):
    from pyspark.sql import functions as F

    from richlens.plans import people
    from tests.comparing import normalise

    rows = spark.read.parquet(f"{odd}/rich_list.parquet")
    split = rows.withColumn("batch", F.pmod(F.xxhash64(F.lit(seed), "person_id", "final_worth", "person_name"),
                                            F.lit(batches)))
    sectors = people.merge_sector_summaries_of(people.sector_summary_of(split, keys=["batch", "category"], mergeable=True))
    assert normalise(map(tuple, sectors.collect())) == normalise(map(tuple, people.sector_summary_of(rows).collect()))
    countries = people.merge_country_summaries_of(people.country_partials_of(split, ["batch", "country"]))
    assert normalise(map(tuple, countries.collect())) == normalise(map(tuple, people.country_summary_of(rows).collect()))
