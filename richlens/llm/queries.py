"""The corpus jobs: each reads its tables and applies one operator with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from richlens.llm import containment, grammar_files, jaccard_join, language_id, periodic_runs, phrase_mining, quality, \
    secret_scan, sentence_pieces, sequence_packing, vector_search
from richlens.session import new_output_dir
from richlens.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as grammar-compressed token files and reads each document's place, length and checksum back."""
    path = new_output_dir(spark, "token_files")
    grammar_files.write_token_files(documents(spark, tables_dir), path, tokenizer_path("byte_bpe_50k.json"))
    return grammar_files.read_documents(spark, path)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return containment.contained_items(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word runs."""
    return jaccard_join.jaccard_groups(documents(spark, tables_dir), width=4, percent=85)


def sentence_piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document and whether they decode to its text."""
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = sentence_pieces.encode(documents(spark, tables_dir).select("doc_id", "text"), model)
    return sentence_pieces.decode(encoded, model, text_col="decoded") \
        .select("doc_id", "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector."""
    return vector_search.top_products(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = documents(spark, tables_dir)
    return language_id.identify(docs.select("doc_id", "text"), docs.where(~in_fold("doc_id", 3, 1)), score_col="score") \
        .select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the patterns' findings, and all spans."""
    found = secret_scan.find_secrets(documents(spark, tables_dir).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "model")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(secret_scan.span_list(by_pattern), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from four fifths of the labels."""
    labels = read_table(spark, tables_dir, "labels").where(~in_fold("doc_id", 5, 0))
    return quality.quality_scores(documents(spark, tables_dir), labels) \
        .select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", "predicted")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the longest of them, and digests of all runs and of the text without repetitions."""
    runs = F.col("runs")
    first = F.array_min(F.transform(runs, lambda r: F.struct((-r["length"]).alias("k"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return periodic_runs.periodic_runs(docs.select("doc_id", "text")).withColumn("longest", first).select(
        "doc_id", F.size(runs).cast("bigint").alias("n_runs"), "longest.start", (-F.col("longest.k")).alias("length"), "longest.period",
        F.call_function("div", -F.col("longest.k") * 1000, F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words belong together most."""
    return phrase_mining.collocations(documents(spark, tables_dir), least=100, most=2000)


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return sequence_packing.packed_sequences(documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"))
