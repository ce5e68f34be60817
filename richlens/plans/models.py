"""Learned jobs: who is self-made, a person's sector from biography text, and
next-day worth forecasts.

Training and scoring are Spark ML pipelines (distributed feature
transformers and estimators); the feature columns are built with DataFrame
expressions.  A fit passes over its training rows several times, so they are
persisted (memory, spilling to disk) for the fit and released after it.  Persons (or notes) whose id is divisible by five are held out of
training so the model can be judged on them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer,
                                UnivariateFeatureSelector, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from richlens.operators.dedupe import desc_key, first_row_per_key
from richlens.plans.feed import daily_close_worth_of
from richlens.sources.tables import BIO_NOTES, RICH_LIST, WORTH_UPDATES, read_table

HOLD_OUT_MODULUS = 5


def held_out(id_col: str) -> F.Column:
    return F.pmod(F.col(id_col), F.lit(HOLD_OUT_MODULUS)) == 0


def latest_row_per_person(people: DataFrame) -> DataFrame:
    """Each person's row with the latest recorded_at; ties to the greatest worth."""
    return first_row_per_key(people, ["person_id"], [*desc_key(F.unix_micros("recorded_at")), *desc_key(F.col("final_worth"))])


# ---------------------------------------------------------------- self-made classifier


def self_made_features(persons: DataFrame) -> DataFrame:
    """Model inputs from a person's row: sector, country and gender as cleaned
    text, age with a missing flag, and the log of positive worth."""
    def clean(c: str) -> F.Column:
        return F.coalesce(F.nullif(F.lower(F.trim(F.col(c))), F.lit("")), F.lit("(none)"))

    worth = F.coalesce(F.col("final_worth"), F.lit(0))
    return persons.select(
        "person_id",
        F.col("self_made").cast("double").alias("label"),
        clean("category").alias("category_f"), clean("country").alias("country_f"), clean("gender").alias("gender_f"),
        F.coalesce(F.col("age").cast("double"), F.lit(0.0)).alias("age_f"),
        F.col("age").isNull().cast("double").alias("age_missing"),
        F.log1p(F.greatest(worth, F.lit(0)).cast("double")).alias("log_worth"),
        (F.coalesce(F.col("age").cast("double"), F.lit(0.0)) ** 2 / 100.0).alias("age_sq"),
    )


def self_made_pipeline() -> Pipeline:
    cats = ["category_f", "country_f", "gender_f"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["age_f", "age_missing", "log_worth", "age_sq"],
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, tol=1e-4)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def self_made_classifier_of(people: DataFrame) -> DataFrame:
    """Trains on persons not held out that have a label, scores every person."""
    features = self_made_features(latest_row_per_person(people))
    training = features.where(~held_out("person_id") & F.col("label").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = self_made_pipeline().fit(training)
    training.unpersist()
    scored = fitted.transform(features)
    return scored.select("person_id", vector_to_array("probability")[1].alias("p_self_made"))


def self_made_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learns whether a listed person is self-made and scores every person."""
    return self_made_classifier_of(read_table(spark, tables_dir, RICH_LIST))


# ---------------------------------------------------------------- sector from biography


def note_labels(notes: DataFrame, people: DataFrame) -> DataFrame:
    """Notes (one per note_id) with the trimmed, lower-cased sector of their
    person's latest row that has a sector; null when there is none."""
    sectors = people.where(F.col("category").isNotNull() & (F.col("category") != "")) \
        .select("person_id", "recorded_at", "final_worth", "category")
    latest = latest_row_per_person(sectors).select(
        "person_id", F.lower(F.trim(F.col("category"))).alias("label_text"))
    latest = latest.where(F.col("label_text") != "")
    one_per_note = notes.dropDuplicates(["note_id"]).select("note_id", "person_id", "body")
    return one_per_note.join(latest, on="person_id", how="left")


# Words for the sector model: runs of letters, lower-cased, so punctuation glued
# to a word does not make it a different feature.
LETTER_RUN = "\\p{L}+"


def word_slots(notes: DataFrame) -> int:
    """Hash slots for the words of ``notes``: a power of two, at least four for each distinct word."""
    words = notes.select(F.explode(F.regexp_extract_all(F.lower("body"), F.lit(LETTER_RUN), 0)).alias("word"))
    return 1 << (4 * words.agg(F.approx_count_distinct("word")).first()[0] + 1).bit_length()


def sector_text_pipeline(slots: int, false_share: float = 0.05) -> Pipeline:
    """Letter-run words -> hashed binary term vector -> the words associated with the
    sector (chi-square, at most ``false_share`` of them by chance) -> multinomial
    logistic regression.

    Keeping only the telling words drops the filler vocabulary that every sector
    shares, which is what lets a small training set generalise.  More notes make
    more words significant, so the model grows with the corpus.
    """
    tokens = RegexTokenizer(inputCol="body", outputCol="tokens", pattern=LETTER_RUN, gaps=False, toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=slots, binary=True)
    labels = StringIndexer(inputCol="label_text", outputCol="label")
    select = UnivariateFeatureSelector(featuresCol="tf", outputCol="telling", labelCol="label", selectionMode="fdr")
    select.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(false_share)
    # With the constant, notes without any telling word still get the most frequent sector.
    features = VectorAssembler(inputCols=["telling", "constant"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.1, tol=1e-4)
    return Pipeline(stages=[tokens, tf, labels, select, features, model])


def sector_from_bio_of(notes: DataFrame, people: DataFrame) -> DataFrame:
    """Trains on labelled notes not held out; predicts a sector for every note with a body."""
    labelled = note_labels(notes, people).where(F.col("body").isNotNull() & (F.col("body") != "")).withColumn("constant", F.lit(1.0))
    training = labelled.where(~held_out("note_id") & F.col("label_text").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = sector_text_pipeline(word_slots(training)).fit(training)
    training.unpersist()
    tokens, tf, labels, *rest = fitted.stages
    scoring = PipelineModel(stages=[tokens, tf, *rest])
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels.labels)
    return to_text.transform(scoring.transform(labelled)).select("note_id", "predicted_category")


def sector_from_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learns a person's sector from biography text and predicts it for every note."""
    return sector_from_bio_of(read_table(spark, tables_dir, BIO_NOTES), read_table(spark, tables_dir, RICH_LIST))


# ---------------------------------------------------------------- worth forecast


def worth_forecast_of(feed: DataFrame, window_days: int = 14) -> DataFrame:
    """Next-day closing worth per person from the feed's daily closes."""
    return worth_forecast_of_closes(daily_close_worth_of(feed), window_days)


def worth_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts each person's closing worth for the day after their last close."""
    return worth_forecast_of(read_table(spark, tables_dir, WORTH_UPDATES))


def worth_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the next-day forecast does: its mean absolute error on each
    person's final close against that of repeating the previous close."""
    return forecast_backtest(read_table(spark, tables_dir, WORTH_UPDATES))


def forecast_backtest(feed: DataFrame, window_days: int = 14) -> DataFrame:
    """Mean absolute error of the forecast and of repeating the last close,
    judged on each person's final close using only the closes before it."""
    closes = daily_close_worth_of(feed)
    final_day = closes.groupBy("person_id").agg(F.max("day").alias("final_day"))
    history = closes.join(final_day, "person_id").where(F.col("day") < F.col("final_day")).select("person_id", "day", "final_worth")
    actual = closes.join(final_day, "person_id").where(F.col("day") == F.col("final_day")) \
        .select("person_id", "day", F.col("final_worth").alias("actual"))
    fc = worth_forecast_of_closes(history, window_days)
    judged = fc.join(actual, on="person_id").where(F.col("forecast_day") == F.col("day"))
    return judged.agg(F.avg(F.abs(F.col("forecast_worth") - F.col("actual"))).alias("mae_forecast"),
                      F.avg(F.abs(F.col("last_close") - F.col("actual"))).alias("mae_last"),
                      F.count(F.lit(1)).alias("n"))


def worth_forecast_of_closes(closes: DataFrame, window_days: int = 14) -> DataFrame:
    """Next-day closing worth per person: the mean of the person's closes within
    ``window_days`` of their last close.

    On the revaluation feed a person's closes move around a level with little
    persistent drift, and a back-test on each person's final close favours this
    level estimate over both the last close and a fitted linear trend.  The
    fitted slope per day is returned as ``trend_per_day`` for inspection.
    ``closes`` holds person_id, day and final_worth; everything is an aggregate
    over at most one row per person and day.
    """
    closes = closes.withColumn("x", F.unix_date("day").cast("double"))
    last = closes.groupBy("person_id").agg(F.max(F.struct("day", "final_worth")).alias("last"))
    recent = closes.join(last, on="person_id").where(F.col("day") > F.date_sub(F.col("last.day"), window_days))
    y = F.col("final_worth").cast("double")
    fit = recent.groupBy("person_id").agg(
        F.first("last").alias("last"), F.count(F.lit(1)).alias("n_closes"),
        F.avg(y).alias("level"), F.regr_slope(y, F.col("x")).alias("trend_per_day"))
    return fit.select("person_id", F.col("last.day").alias("last_day"), F.col("last.final_worth").alias("last_close"),
                      F.date_add(F.col("last.day"), 1).alias("forecast_day"), F.col("level").alias("forecast_worth"),
                      "trend_per_day", "n_closes")


WORTH_FORECAST_SQL = """
WITH c AS (SELECT person_id, CAST(timezone('UTC', observed_at) AS DATE) AS day,
                  arg_max(final_worth, (observed_at, update_id)) AS final_worth
           FROM worth_updates WHERE final_worth IS NOT NULL GROUP BY 1, 2),
l AS (SELECT person_id, max(day) AS last_day, arg_max(final_worth, day) AS last_close FROM c GROUP BY person_id),
r AS (SELECT c.*, l.last_day, l.last_close FROM c JOIN l USING (person_id) WHERE c.day > l.last_day - INTERVAL 14 DAY)
SELECT person_id, any_value(last_day) AS last_day, any_value(last_close) AS last_close,
       CAST(any_value(last_day) + INTERVAL 1 DAY AS DATE) AS forecast_day, avg(final_worth) AS forecast_worth,
       CASE WHEN count(*) >= 2
            THEN regr_slope(final_worth::DOUBLE, date_diff('day', DATE '1970-01-01', day)::DOUBLE) END AS trend_per_day,
       count(*)::BIGINT AS n_closes
FROM r GROUP BY person_id
"""
