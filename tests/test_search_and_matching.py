"""Note search, misspelt names, the master list and report checks against SQL and brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from richlens.plans import name_matching, quality, reports, search
from tests.comparing import assert_same, duck

QUERIES = [
    (search.search_notes, search.SEARCH_NOTES_SQL),
    (quality.master_person_list, quality.MASTER_PERSON_LIST_SQL),
    (reports.audit_share_reports, reports.AUDIT_SHARE_REPORTS_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    assert_same(query(spark, folder), duck(folder), sql, digits=6)


def test_skipped_blocks_lose_no_note(spark, tmp_path, monkeypatch):
    """Small blocks, of which most can't reach the best scores."""
    monkeypatch.setattr(search, "NOTES_PER_BLOCK", 4)
    monkeypatch.setattr(search, "FIRST_BLOCKS", 1)
    draw = random.Random(6)
    notes = [(k, " ".join(draw.choice(["ore", "Copper,", "mine", "gold"] + ["tale"] * 12) for _ in range(draw.randint(1, 60)))) for k in range(400)]
    df = spark.createDataFrame(notes, "note_id bigint, body string")
    search.write_note_index(df, str(tmp_path / "small"))
    monkeypatch.setattr(search, "NOTES_PER_BLOCK", 1000)
    search.write_note_index(df, str(tmp_path / "one"))
    small, one = (sorted(map(tuple, search.search_index(spark, str(tmp_path / d), ["copper ore", "gold gold", "none"]).collect())) for d in ("small", "one"))
    assert small == one and len(small) == 20


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_names_equal_all_pairs(spark):
    """Made-up names of any length with up to three edits."""
    draw = random.Random(9)
    old = {"".join(draw.choice("abcde") for _ in range(draw.choice([1, 2, 3, 5, 8, 12, 20]))) for _ in range(150)}
    new = {"a", "zz", "zzzz"}
    for name in sorted(old):
        letters = list(name)
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(letters) + 1)
            letters[at : at + draw.randint(0, 1)] = draw.choice([[], ["x"], ["a"]])
        new.add("".join(letters) or "b")
    got = {r["new_name"]: (r["edits"], r["old_name"]) for r in name_matching.match_names(
        spark.createDataFrame([(n,) for n in new], "new_name string"), spark.createDataFrame([(n,) for n in old], "old_name string")).collect()}
    nearest = {n: min((distance(n, o), o) for o in old) for n in new - old}
    assert got == {n: best for n, best in nearest.items() if best[0] <= 2}


def test_name_keys_are_never_broadcast(spark, capsys):
    """A small table of names has so many keys that they would not fit into one process."""
    names = lambda column: spark.range(50).select(F.concat(F.lit("made up name "), "id").alias(column))
    name_matching.match_names(names("new_name"), names("old_name")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_report_problems_by_hand(spark):
    lines = ["0\tTech   60.0%   2   600   300.0   Ana", "0\tFood   40.0%   2   400   200.0   Bo", "1\tFood   40.0%   2   400   201.0   Bo\r",
             "2\tOre   1.0%   1   0   0.0   ", "broken", " ", "3\tArt   0.0%   0   0   0.0   Cy"]
    saved = spark.createDataFrame([("run/part-0", k, v) for k, v in enumerate(lines, 1)], "file_name string, line_no bigint, value string")
    got = {r["line_no"]: r["problem"] for r in reports.audit_share_reports_of(saved).collect()}
    assert got == {2: "repeated", 3: "wrong_mean", 4: "wrong_share", 5: "unreadable", 7: "unreadable"}
