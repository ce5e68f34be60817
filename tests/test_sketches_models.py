"""Approximate and learned jobs, judged against exact answers and held-out labels."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from richlens.plans import models
from tests.comparing import data_dir, duck


def test_self_made_auc_on_held_out(spark, sf):
    people = spark.read.parquet(f"{sf}/rich_list.parquet")
    scored = models.self_made_classifier(spark, sf)
    labels = models.latest_row_per_person(people).select("person_id", F.col("self_made").cast("double").alias("label"))
    judged = scored.join(labels, "person_id").where(models.held_out("person_id") & F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_self_made", labelCol="label").evaluate(judged)
    assert auc >= 0.68
    assert scored.count() == people.select("person_id").distinct().count()


def test_sector_from_bio_accuracy_on_held_out(spark, sf):
    notes = spark.read.parquet(f"{sf}/bio_notes.parquet")
    people = spark.read.parquet(f"{sf}/rich_list.parquet")
    predicted = models.sector_from_bio(spark, sf)
    labels = models.note_labels(notes, people).where(
        models.held_out("note_id") & F.col("label_text").isNotNull() & (F.col("body") != ""))
    judged = predicted.join(labels, "note_id")
    accuracy = judged.where(F.col("predicted_category") == F.col("label_text")).count() / judged.count()
    assert accuracy >= 0.75


def test_forecast_is_the_recent_level(spark):
    import datetime as dt
    # made-up closes: person 1 grows by 10 a day, person 2 is flat, person 3 has one close
    rows = [(1, dt.date(2026, 1, d), 100 + 10 * d) for d in range(1, 8)] + \
           [(2, dt.date(2026, 1, d), 50) for d in range(1, 8)] + [(3, dt.date(2026, 1, 5), 70)]
    closes = spark.createDataFrame(rows, "person_id bigint, day date, final_worth bigint")
    got = {r["person_id"]: (r["forecast_day"], round(r["forecast_worth"], 6), r["trend_per_day"])
           for r in models.worth_forecast_of_closes(closes, window_days=3).collect()}
    assert got[1][:2] == (dt.date(2026, 1, 8), 160.0) and round(got[1][2], 6) == 10.0
    assert got[2][:2] == (dt.date(2026, 1, 8), 50.0)
    assert got[3] == (dt.date(2026, 1, 6), 70.0, None)


def test_forecast_backtest_matches_last_close_or_better(spark):
    sf = data_dir("sf0.1")
    row = models.worth_forecast_backtest(spark, sf).first()
    assert row["n"] > 100 and row["mae_forecast"] <= row["mae_last"]


def test_forecast_matches_sql(spark, odd):
    from tests.comparing import assert_same
    assert_same(models.worth_forecast(spark, odd), duck(odd), models.WORTH_FORECAST_SQL, digits=6)


def test_models_score_every_person_and_note_on_odd_rows(spark, odd):
    people = spark.read.parquet(f"{odd}/rich_list.parquet")
    notes = spark.read.parquet(f"{odd}/bio_notes.parquet")
    scored = models.self_made_classifier(spark, odd)
    assert scored.count() == people.select("person_id").distinct().count()
    assert scored.where((F.col("p_self_made") < 0) | (F.col("p_self_made") > 1)).count() == 0
    predicted = models.sector_from_bio(spark, odd)
    with_body = notes.where(F.col("body").isNotNull() & (F.col("body") != "")).select("note_id").distinct()
    assert predicted.count() == with_body.count()
    assert predicted.select("note_id").distinct().count() == predicted.count()
