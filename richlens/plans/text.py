"""Text jobs over biography notes: word frequencies, word positions, frequent
words, vocabulary sizes and near-duplicate notes.

Words are maximal runs of characters other than space, tab, line feed,
carriage return and form feed, kept exactly as written.  Splitting is a
regular-expression extraction inside the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from richlens.functions.text import WORD_PATTERN, words
from richlens.operators.aggregates import grand_total
from richlens.operators.similarity import equal_sets, near_duplicate_pairs, similar_set_pairs
from richlens.plans.people import top_per_group
from richlens.plans.publication import sector_of_person
from richlens.sources.sinks import stored
from richlens.sources.tables import BIO_NOTES, RICH_LIST, read_table

# A word for comparing topics: a run of letters and combining marks.
LETTERS_PATTERN = r"[\p{L}\p{M}]+"


def _notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BIO_NOTES)


def tokenize_of(df: DataFrame, text: str = "body", id_col: str = "note_id") -> DataFrame:
    """One row per word occurrence: id, 0-based position among the text's words, word."""
    return df.select(id_col, F.posexplode(words(text)).alias("pos", "word"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence in each biography note, with its position."""
    return tokenize_of(_notes(spark, tables_dir))


TOKENIZE_SQL = f"""
SELECT note_id, (i - 1)::INTEGER AS pos, w[i] AS word
FROM (SELECT note_id, regexp_extract_all(body, '{WORD_PATTERN}') AS w FROM bio_notes WHERE body IS NOT NULL),
     LATERAL (SELECT unnest(range(1, len(w) + 1)) AS i)
"""


def word_count_of(df: DataFrame, text: str = "body") -> DataFrame:
    """Occurrences of every distinct word (counts combine map-side before the shuffle)."""
    return df.select(F.explode(words(text)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every word over all biography note bodies."""
    return word_count_of(_notes(spark, tables_dir))


WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(body, '{WORD_PATTERN}')) AS word FROM bio_notes)
GROUP BY word
"""


def top_words_of(df: DataFrame, k: int = 100, text: str = "body") -> DataFrame:
    """The ``k`` most frequent words with their counts.

    Counts are combined map-side and the top ``k`` are taken with a
    distributed top-k (each task keeps its best ``k``), so no task holds more
    than its own distinct words.  The counts are exact, which is within any
    error bound an approximate count would promise.
    """
    counts = word_count_of(df, text)
    return counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k) \
        .select("word", F.col("n").alias("approx_n"))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent words over all biography notes."""
    return top_words_of(_notes(spark, tables_dir))


def approx_distinct_words_by_lang_of(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words per language (null language is one group).

    HyperLogLog++ sketches merge map-side, so memory per group is fixed
    whatever the vocabulary size.
    """
    occurrences = df.select("lang", F.explode(words("body")).alias("word"))
    return occurrences.groupBy("lang").agg(F.approx_count_distinct("word", rsd=rsd).cast("double").alias("approx_words"))


def approx_distinct_words_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate vocabulary size of the biography notes in each language."""
    return approx_distinct_words_by_lang_of(_notes(spark, tables_dir))


def note_word_sets(notes: DataFrame) -> DataFrame:
    """(note_id, words): each note's distinct words; rows repeating a note_id are one note."""
    one_per_note = notes.where(F.col("body").isNotNull()).dropDuplicates(["note_id"])
    return one_per_note.select("note_id", F.array_distinct(words("body")).alias("words"))


def near_duplicate_notes_of(notes: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of notes whose word sets have a Jaccard similarity of at least ``threshold``.

    Notes with fewer than five distinct words take no part.
    """
    pairs = near_duplicate_pairs(note_word_sets(notes), "note_id", "words", threshold, min_items=5)
    return pairs.select(F.col("id_a").alias("note_id_a"), F.col("id_b").alias("note_id_b"), "similarity")


def near_duplicate_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of biography notes whose word sets are nearly the same."""
    return near_duplicate_notes_of(_notes(spark, tables_dir))


def note_duplicate_links_of(notes: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Duplicates without every pair of copies: each note with the word set of an
    earlier one is linked to the first such note (``copy``), and only first notes
    are compared with each other (``near``, greater id first).

    The number of copy links grows with the notes, however often one is copied.
    """
    groups, members = equal_sets(note_word_sets(notes), "note_id", "words", min_items=5)
    firsts = stored(groups.select(F.col("first").alias("id"), "items"), "first_notes")
    copies = members.where(F.col("id") != F.col("first")).select(
        F.col("id").alias("note_id"), F.col("first").alias("linked_id"), F.lit("copy").alias("kind"), F.lit(1.0).alias("similarity"))
    near = similar_set_pairs(firsts, threshold).select(
        F.col("id_b").alias("note_id"), F.col("id_a").alias("linked_id"), F.lit("near").alias("kind"), "similarity")
    return copies.unionByName(near)


def note_duplicate_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies and near duplicates among biography notes, one link per copy."""
    return note_duplicate_links_of(_notes(spark, tables_dir))


def sector_keywords_of(notes: DataFrame, people: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words that set each sector's notes apart from all others.

    A word found in ``a`` notes of a sector, where ``e`` would be expected if
    the word were spread evenly, scores (a - e) / sqrt(e).  A sector is a person's
    latest one, trimmed and in lower case.  Each note also counts once under the
    empty word, so a single aggregate gives the counts of words and of notes.
    """
    found = F.transform(F.regexp_extract_all("body", F.lit(LETTERS_PATTERN), 0), F.lower)
    texts = notes.dropDuplicates(["note_id"]).select("person_id", F.array_distinct(found).alias("words"))
    sectors = sector_of_person(people, F.lower(F.trim("category")))
    word = F.explode(F.when(F.size("words") > 0, F.concat("words", F.array(F.lit(""))))).alias("word")
    counts = texts.join(sectors, "person_id").select(F.col("category").alias("sector"), word) \
        .groupBy("sector", "word").agg(F.count(F.lit(1)).alias("n_notes"))
    counts = stored(counts, "sector_words")
    sizes = counts.where(F.col("word") == "").select("sector", F.col("n_notes").alias("s"))
    total = grand_total(sizes, "s").scalar()
    holding = counts.where(F.col("word") != "").withColumn("d", F.sum("n_notes").over(Window.partitionBy("word")))
    expected = (F.col("s") * F.col("d")).cast("double") / total
    scored = holding.join(sizes, "sector").select("sector", "word", "n_notes", ((F.col("n_notes") - expected) / F.sqrt(expected)).alias("score"))
    ranked = top_per_group(scored, ["sector"], [F.col("score").desc(), F.col("word").asc()], k)
    return ranked.select("sector", "rank", "word", "n_notes", "score")


def sector_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty words most typical of each sector's biography notes."""
    return sector_keywords_of(_notes(spark, tables_dir), read_table(spark, tables_dir, RICH_LIST))


SECTOR_KEYWORDS_SQL = """
WITH p AS (SELECT person_id, arg_min(lower(trim(category)), (-epoch_us(recorded_at), lower(trim(category)))) AS sector
           FROM rich_list WHERE trim(category) <> '' GROUP BY person_id),
t AS (SELECT n.note_id, p.sector, list_distinct(list_transform(regexp_extract_all(n.body, '[\\pL\\pM]+'), lambda w: lower(w))) AS words
      FROM (SELECT DISTINCT note_id, person_id, body FROM bio_notes) n JOIN p ON n.person_id = p.person_id),
u AS (SELECT * FROM t WHERE len(words) > 0),
a AS (SELECT sector, word, count(*) AS a FROM (SELECT sector, unnest(words) AS word FROM u) GROUP BY 1, 2),
e AS (SELECT a.*, s.s * sum(a.a) OVER (PARTITION BY a.word)::DOUBLE / (SELECT count(*) FROM u) AS e
      FROM a JOIN (SELECT sector, count(*) AS s FROM u GROUP BY 1) s ON a.sector = s.sector),
r AS (SELECT *, (a - e) / sqrt(e) AS score FROM e)
SELECT * FROM (SELECT sector, row_number() OVER (PARTITION BY sector ORDER BY score DESC, word)::INTEGER AS rank, word, a AS n_notes, score FROM r)
WHERE rank <= 20
"""
