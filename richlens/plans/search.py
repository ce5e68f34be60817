"""Ranked search over biography notes with an inverted index that skips blocks.

Notes are dealt into blocks by id.  The index holds, per word and block, the notes
with the word, what each would add to a score, and the greatest of these values.
A search first adds up these bounds per block, scores the most promising blocks,
and then only those whose bound reaches the worst score found.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from richlens.operators.dedupe import distinct_by_key
from richlens.plans.people import top_per_group
from richlens.plans.text import LETTERS_PATTERN
from richlens.session import new_output_dir
from richlens.sources.sinks import stored
from richlens.sources.tables import BIO_NOTES, read_table

SEARCHES = ("cloud startup platform", "bank deposits and lending", "drugs from the clinics", "copper ore")
NOTES_PER_BLOCK = 1024
# Blocks of each search that are scored to find out which others can still matter.
FIRST_BLOCKS = 4
# How fast repeated words stop counting, and the part of that which follows the note's length.
SATURATION, BY_LENGTH = 1.2, 0.75


def _letter_words(text: str) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(LETTERS_PATTERN), 0), F.lower)


def write_note_index(notes: DataFrame, path: str) -> None:
    """Writes the index of ``notes`` to ``path``: ``words`` (per word and block: notes,
    bound, entries) and ``size`` (the number of notes with words)."""
    texts = distinct_by_key(notes.select("note_id", "body"), ["note_id"]).select("note_id", _letter_words("body").alias("words")) \
        .select("note_id", F.size("words").alias("length"), "words").where("length > 0")
    texts = stored(texts, "note_words")
    texts.agg(F.count(F.lit(1)).alias("notes"), F.avg("length").alias("mean_length")).write.parquet(f"{path}/size")
    mean = F.broadcast(texts.sparkSession.read.parquet(f"{path}/size").select("mean_length"))
    counts = texts.select("note_id", "length", F.explode("words").alias("word")).groupBy("word", "note_id", "length").agg(F.count(F.lit(1)).alias("f"))
    damped = F.col("f") + SATURATION * (1 - BY_LENGTH) + SATURATION * BY_LENGTH * F.col("length") / F.col("mean_length")
    parts = counts.join(mean).select("word", "note_id", F.floor(F.col("note_id") / NOTES_PER_BLOCK).alias("block"), ((SATURATION + 1) * F.col("f") / damped).alias("part"))
    blocks = parts.groupBy("word", "block").agg(F.count(F.lit(1)).alias("notes"), F.max("part").alias("bound"), F.collect_list(F.struct("note_id", "part")).alias("entries"))
    blocks.repartitionByRange("word").sortWithinPartitions("word", "block").write.parquet(f"{path}/words")


def search_index(spark: SparkSession, path: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """(query, rank, note_id, score): the ``k`` notes of the index at ``path`` that fit each
    search text best, ties to the least id; the same as scoring every note."""
    asked = spark.createDataFrame([(s,) for s in searches], "query string").select("query", F.explode(_letter_words("query")).alias("word")) \
        .groupBy("query", "word").agg(F.count(F.lit(1)).alias("times"))
    wanted = [r["word"] for r in asked.select("word").distinct().collect()]  # the words of the search texts
    index, total = spark.read.parquet(f"{path}/words").where(F.col("word").isin(wanted)), spark.read.parquet(f"{path}/size").select("notes").scalar()
    holding = index.groupBy("word").agg(F.sum("notes").alias("d"))
    weight = F.col("times") * F.log(1 + (total - F.col("d") + 0.5) / (F.col("d") + 0.5))
    weights = stored(asked.join(holding, "word").select("query", "word", weight.alias("weight")), "word_weights")
    bounds = stored(index.select("word", "block", "bound").join(F.broadcast(weights), "word").groupBy("query", "block")
                    .agg(F.sum(F.col("weight") * F.col("bound")).alias("bound")), "block_bounds")

    def best(blocks: DataFrame) -> DataFrame:
        """The ``k`` best notes of each search within its ``blocks``."""
        entries = index.select("word", "block", "entries").join(F.broadcast(weights), "word").join(blocks.select("query", "block"), ["query", "block"], "left_semi")
        scores = entries.select("query", "weight", F.explode("entries").alias("e")).groupBy("query", "e.note_id").agg(F.round(F.sum(F.col("weight") * F.col("e.part")), 6).alias("score"))
        return top_per_group(scores, ["query"], [F.col("score").desc(), F.col("note_id").asc()], k)

    first = best(top_per_group(bounds, ["query"], [F.col("bound").desc(), F.col("block").asc()], FIRST_BLOCKS))
    worst = first.groupBy("query").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("worst"))
    left = bounds.join(F.broadcast(worst), "query").where(F.col("worst").isNull() | (F.col("bound") >= F.col("worst") - 1e-6))
    return best(left).select("query", "rank", "note_id", "score")


def search_notes(spark: SparkSession, tables_dir: str, searches: Sequence[str] = SEARCHES, out_dir: str | None = None) -> DataFrame:
    """Indexes the biography notes and returns the ten notes that fit each search text best."""
    out = out_dir or new_output_dir(spark, "note_index")
    write_note_index(read_table(spark, tables_dir, BIO_NOTES), out)
    return search_index(spark, out, searches)


SEARCH_NOTES_SQL = f"""
WITH q AS (SELECT unnest({list(SEARCHES)}) AS query),
w AS (SELECT query, unnest(string_split(query, ' ')) AS word FROM q),
t AS (SELECT note_id, list_transform(regexp_extract_all(body, '[\\pL\\pM]+'), lambda x: lower(x)) AS words FROM (SELECT DISTINCT note_id, body FROM bio_notes)),
n AS (SELECT note_id, words, len(words) AS l FROM t WHERE len(words) > 0),
s AS (SELECT count(*) AS n, avg(l) AS a FROM n),
f AS (SELECT word, note_id, l, count(*) AS f FROM (SELECT note_id, l, unnest(words) AS word FROM n) GROUP BY ALL),
d AS (SELECT word, count(*) AS d FROM f GROUP BY word),
r AS (SELECT query, note_id, round(sum(ln(1 + (s.n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / s.a)), 6) AS score
      FROM w JOIN f USING (word) JOIN d USING (word), s GROUP BY query, note_id)
SELECT query, rank, note_id, score FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, note_id)::INTEGER AS rank FROM r) WHERE rank <= 10
"""
