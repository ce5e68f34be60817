"""Persons in newly published list files matched with stored names that are spelt differently.

Two edits leave at least two of a name's four quarters as they were, moved by no
more than the edits.  Stored names are therefore keyed by each pair of their
quarters, unmatched new names by the same pieces at every place that two edits
allow.  Such a key covers half a name and is rare, so few pairs are compared
letter by letter, and no pair within two edits is missed.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from richlens.functions.csv import field
from richlens.functions.names import letter_key
from richlens.sources.lines import parse_list_lines
from richlens.sources.sinks import stored
from richlens.sources.tables import RICH_LIST, RICH_LIST_LINES, read_table

MOST_EDITS = 2
PARTS = 4


def _part_key(name: Column, length: Column, first: Column, second: Column, moved: Column, moved_on: Column) -> Column:
    """A hash of two quarters of a name of ``length`` letters, read from ``name`` with each quarter moved."""
    def piece(part: Column, by: Column) -> Column:
        start = F.floor(part * length / PARTS)
        return F.substring(name, (start + by + 1).cast("int"), (F.floor((part + 1) * length / PARTS) - start).cast("int"))
    return F.xxhash64(length, first, second, piece(first, moved), piece(second, moved_on))


def _keyed(names: DataFrame, name: str, moves: list[tuple[int, int, int, int, int]]) -> DataFrame:
    """``names`` with a key for each of ``moves``: length lost against the other name, two quarters, their shifts."""
    options = F.array(*[F.struct(*[F.lit(x).alias(c) for c, x in zip("dijab", m)]) for m in moves])
    length = F.length(name) - F.col("m.d")
    inside = (length > 0) & (F.floor(F.col("m.i") * length / PARTS) + F.col("m.a") >= 0) & (F.floor(F.col("m.j") * length / PARTS) + F.col("m.b") >= 0)
    return names.select("*", F.explode(options).alias("m")).where(inside) \
        .select(name, _part_key(F.col(name), length, *[F.col(f"m.{c}") for c in "ijab"]).alias("key"))


def match_names(new: DataFrame, old: DataFrame) -> DataFrame:
    """(new_name, old_name, edits): for each name in ``new`` (new_name) that isn't in ``old``
    (old_name) a closest old name within two edits, ties to the smallest; names are distinct."""
    unknown = stored(new.join(old, F.col("new_name") == F.col("old_name"), "left_anti"), "unknown_names")
    pairs = list(combinations(range(PARTS), 2))
    span = range(-MOST_EDITS, MOST_EDITS + 1)
    moves = [(d, i, j, a, b) for d, a, b in product(span, span, span) if abs(a) + abs(b - a) + abs(d - b) <= MOST_EDITS for i, j in pairs]
    # A name has up to hundreds of keys, which its table's size doesn't show: both sides are shuffled, never broadcast.
    candidates = _keyed(unknown, "new_name", moves).join(_keyed(old, "old_name", [(0, i, j, 0, 0) for i, j in pairs]).hint("merge"), "key")
    near = candidates.select("new_name", "old_name", F.levenshtein("new_name", "old_name", MOST_EDITS).alias("edits")).where("edits >= 0")
    return near.groupBy("new_name").agg(F.min(F.struct("edits", "old_name")).alias("best")).select("new_name", "best.old_name", "best.edits")


def match_misspelt_names_of(lines: DataFrame, people: DataFrame) -> DataFrame:
    """Names on list lines that no stored name equals by its letters, with the nearest stored name and its least person_id."""
    given = parse_list_lines(lines).select(field("fields", 3).alias("name")).where(F.col("name") != "personName").distinct()
    new = stored(given.select(letter_key("name").alias("new_name")), "new_names").where("new_name <> ''").distinct()
    listed = stored(people.where("person_name IS NOT NULL").select(letter_key("person_name").alias("old_name"), "person_id"), "listed_names") \
        .where("old_name <> ''").groupBy("old_name").agg(F.min("person_id").alias("person_id"))
    old = stored(listed, "old_names")
    return match_names(new, old.select("old_name")).join(old, "old_name").select("new_name", "old_name", "edits", "person_id")


def match_misspelt_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds the listed person behind each name that new list files spell differently."""
    return match_misspelt_names_of(read_table(spark, tables_dir, RICH_LIST_LINES), read_table(spark, tables_dir, RICH_LIST))
