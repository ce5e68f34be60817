"""Text jobs: exact ones against DuckDB, approximate ones against exact answers and their bounds."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from richlens.plans import text
from tests.comparing import assert_same, data_dir, duck

WORD = re.compile(r"[^ \t\n\r\f]+")


def test_word_count_matches_sql(spark, odd):
    assert_same(text.word_count(spark, odd), duck(odd), text.WORD_COUNT_SQL)


def test_tokenize_matches_sql(spark, odd):
    assert_same(text.tokenize(spark, odd), duck(odd), text.TOKENIZE_SQL)


def test_word_rules(spark):
    # vertical tab and no-break space stay inside words; the five separators split
    df = spark.createDataFrame([(1, "a\x0bb c\u00a0d\te\r\nf\x0cg  caf\u00e9 cafe\u0301"), (2, None), (3, "   ")],
                               "note_id bigint, body string")
    got = {r["word"]: r["n"] for r in text.word_count_of(df).collect()}
    assert got == {"a\x0bb": 1, "c\u00a0d": 1, "e": 1, "f": 1, "g": 1, "caf\u00e9": 1, "cafe\u0301": 1}
    toks = [(r["note_id"], r["pos"], r["word"]) for r in text.tokenize_of(df).orderBy("note_id", "pos").collect()]
    assert toks[0] == (1, 0, "a\x0bb") and toks[-1] == (1, 6, "cafe\u0301")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_top_words_within_bounds(spark, tables):
    sf = data_dir(tables)
    exact = {w: n for w, n in duck(sf).execute(text.WORD_COUNT_SQL).fetchall()}
    total = sum(exact.values())
    got = {r["word"]: r["approx_n"] for r in text.approx_top_words(spark, sf).collect()}
    assert len(got) == 100
    for w, n in got.items():
        assert exact[w] <= n <= exact[w] + 0.001 * total
    hundredth = sorted(exact.values(), reverse=True)[99]
    assert all(w in got for w, n in exact.items() if n > hundredth + 0.001 * total)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_distinct_words_within_five_percent(spark, tables):
    sf = data_dir(tables)
    sql = f"""SELECT lang, count(DISTINCT w) FROM (SELECT lang, unnest(regexp_extract_all(body, '{text.WORD_PATTERN}')) AS w
              FROM bio_notes) GROUP BY lang"""
    exact = dict(duck(sf).execute(sql).fetchall())
    got = {r["lang"]: r["approx_words"] for r in text.approx_distinct_words_by_lang(spark, sf).collect()}
    assert set(got) == set(exact)
    for lang, n in exact.items():
        assert abs(got[lang] - n) <= 0.05 * n


def test_near_duplicates_against_all_pairs(spark, odd):
    notes = spark.read.parquet(f"{odd}/bio_notes.parquet")
    sets = {}
    for r in notes.select("note_id", "body").collect():
        if r["body"] is not None and r["note_id"] not in sets:
            s = set(WORD.findall(r["body"]))
            if len(s) >= 5:
                sets[r["note_id"]] = s
    ids = sorted(sets)
    truth = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.8:
                truth[(a, b)] = j
    got = {(r["note_id_a"], r["note_id_b"]): r["similarity"] for r in text.near_duplicate_notes(spark, odd).collect()}
    high = [p for p, j in truth.items() if j >= 0.9]
    assert high, "the test tables should hold near-duplicate notes"
    assert sum(p in got for p in high) >= 0.95 * len(high)
    for p, s in got.items():
        assert p in truth and abs(s - truth[p]) <= 0.06 * truth[p]


def test_near_duplicates_with_many_copies(spark):
    # made-up notes: five copies of one text, one near copy, one unrelated and one short note
    base = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    rows = [(i, base) for i in range(1, 6)] + [(6, base + " nu"), (7, "one two three four five six"), (8, "too short")]
    notes = spark.createDataFrame(rows, "note_id bigint, body string")
    got = {(r["note_id_a"], r["note_id_b"]): round(r["similarity"], 6) for r in text.near_duplicate_notes_of(notes).collect()}
    expected = {(a, b): 1.0 for a in range(1, 6) for b in range(a + 1, 6)}
    expected.update({(a, 6): round(12 / 13, 6) for a in range(1, 6)})
    assert got == expected
