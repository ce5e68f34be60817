"""Prepares a text corpus for training: the stages from raw documents to token ids.

Each stage gets what the one before it kept.  All but the last return the
columns of the documents table.  Stages judge whole texts and drop or change
documents only for their own reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from richlens.llm import containment, jaccard_join, language_id, secret_scan, sentence_pieces
from richlens.llm.id_sets import broadcast_if_few
from richlens.llm.queries import documents, tokenizer_path
from richlens.sources.sinks import stored
from richlens.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for every row, as ``_row``: document ids may repeat.
    Stored, because the numbers change when the rows are read in another order."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def _without(numbered: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents without the rows in ``rejected``."""
    rows = stored(rejected.select("_row").distinct(), "rejected")
    return numbered.join(broadcast_if_few(rows), "_row", "left_anti").drop("_row")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a language that the labelled documents teach; texts without
    letters and texts that fit none of the languages go.  If no document with letters
    has a label, there is no language to fit, and all texts with letters stay."""
    readable = docs.where(language_id.has_letters(F.col("text")))
    if readable.where(F.col("lang").isNotNull()).isEmpty():
        return readable
    return language_id.identify(docs, docs).where(F.col("lang_score") >= LEAST_LANGUAGE_SCORE).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group that shares 80 percent of its five-word runs: the one with
    the least document id, and of several with that id the first.  A row without an id is
    kept only if its whole group has none."""
    numbered = _numbered(docs)
    groups = jaccard_join.jaccard_groups(numbered, width=5, percent=80, id_col="_row")
    members = stored(groups.join(numbered.select("_row", "doc_id"), "_row")
                     .select("_row", "component_id", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("place")), "members")
    firsts = stored(members.groupBy("component_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
                    .select("component_id", F.col("first._row").alias("first")), "firsts")
    return _without(numbered, members.join(broadcast_if_few(firsts), "component_id").where(F.col("_row") != F.col("first")))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    numbered = _numbered(docs)
    found = containment.contained_items(numbered, read_table(spark, sf_dir, "benchmark"), id_col="_row")
    return _without(numbered, found.select(F.col("doc_id").alias("_row")))


def secrets_replaced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps all documents and replaces the secrets in their texts."""
    cleaned = secret_scan.find_secrets(docs).withColumn("text", secret_scan.without_secrets(F.col("text"), F.col("secrets")))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as SentencePiece ids, ready for training."""
    return sentence_pieces.encode(docs, tokenizer_path("piece_bpe_32k.model")).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("secret scans", secrets_replaced),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table, each written and read back before the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
