"""The current list, release changes, monthly sectors, saved history, keywords and
duplicate links against SQL, on clean and odd tables, and reruns on own output."""

from __future__ import annotations

import os
import tempfile

import pytest

from richlens.functions.text import WORD_PATTERN
from richlens.operators.windows import with_parallel_row_index
from richlens.plans import people, publication, reports, text
from tests.comparing import assert_same, duck, normalise

QUERIES = [
    (people.country_summary_by_sector, people.COUNTRY_SUMMARY_BY_SECTOR_SQL),
    (publication.publish_current_list, publication.PUBLISH_CURRENT_LIST_SQL),
    (publication.list_release_changes, publication.LIST_RELEASE_CHANGES_SQL),
    (publication.monthly_sector_worth, publication.MONTHLY_SECTOR_WORTH_SQL),
    (reports.saved_sector_history, reports.SAVED_SECTOR_HISTORY_SQL),
    (text.sector_keywords, text.SECTOR_KEYWORDS_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), duck(odd), sql)


def test_publishing_the_published_list_changes_nothing(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="richlens-list-"), "list")
    first = publication.publish_current_list(spark, odd, out_dir=out)
    again = publication.publish_current_list(spark, odd, published_list=out)
    assert first.count() > 0
    assert normalise([tuple(r) for r in again.collect()]) == normalise([tuple(r) for r in first.collect()])


def test_parallel_row_index_numbers_in_order(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr("(id * 7919) % 5000 AS v", "id")
    rows = with_parallel_row_index(df, [df.v.desc()]).collect()
    assert sorted((r["idx"], r["v"]) for r in rows) == [(i, 4999 - i) for i in range(5000)]
    assert with_parallel_row_index(df.where("v < 0"), [df.v.desc()]).collect() == []


def test_silent_months_carry_the_last_worth(spark):
    feed = spark.sql("""SELECT * FROM VALUES (1L, 1L, TIMESTAMP'2026-01-31 23:00:00Z', 10L), (2L, 1L, TIMESTAMP'2026-04-01 00:00:00Z', 30L),
        (3L, 2L, TIMESTAMP'2026-02-10 00:00:00Z', 5L) AS t(update_id, person_id, observed_at, final_worth)""")
    listed = spark.sql("SELECT id AS person_id, TIMESTAMP'2026-01-01 00:00:00Z' AS recorded_at, 'Tech' AS category FROM range(1, 3)")
    got = sorted((str(r["month"]), r["n"], r["total_worth"]) for r in publication.monthly_sector_worth_of(feed, listed).collect())
    assert got == [("2026-01-01", 1, 10), ("2026-02-01", 2, 15), ("2026-03-01", 2, 15), ("2026-04-01", 2, 35)]


def test_duplicate_links_against_all_pairs(spark, odd):
    links = text.note_duplicate_links(spark, odd).collect()
    sets = {i: frozenset(w) for i, w in duck(odd).execute(
        f"SELECT note_id, any_value(regexp_extract_all(body, '{WORD_PATTERN}')) FROM bio_notes WHERE body IS NOT NULL GROUP BY 1").fetchall()}
    first = {}
    for i in sorted(sets):
        if len(sets[i]) >= 5:
            first.setdefault(sets[i], i)
    copies = {(i, first[s]) for i, s in sets.items() if len(s) >= 5 and first[s] != i}
    assert {(r["note_id"], r["linked_id"]) for r in links if r["kind"] == "copy"} == copies
    near = {(r["note_id"], r["linked_id"]): r["similarity"] for r in links if r["kind"] == "near"}
    groups = sorted((i, s) for s, i in first.items())
    alike = {(b, a): len(s & t) / len(s | t) for n, (a, s) in enumerate(groups) for b, t in groups[n + 1:]
             if min(len(s), len(t)) >= 0.8 * max(len(s), len(t)) and len(s & t) >= 0.8 * len(s | t)}
    assert all(pair in alike and similarity == pytest.approx(alike[pair]) for pair, similarity in near.items())
    close = [pair for pair, similarity in alike.items() if similarity >= 0.9]
    assert sum(pair in near for pair in close) >= 0.95 * len(close)


def _list_folder(lines):
    folder = tempfile.mkdtemp(prefix="richlens-csv-")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def test_file_reports_list_or_refuse_malformed_numbers(spark):
    # Made-up list lines.
    cpi = "," * 19
    folder = _list_folder(["id,finalWorth,category,personName,age,country", f"1,500,Tech,Ann,40,Peru{cpi}118.0", "",
                           f"2,n/a,Tech,Bob,07,Peru{cpi}120.0"])
    out = os.path.join(tempfile.mkdtemp(prefix="richlens-out-"), "reports")
    got = {tuple(r) for r in reports.all_reports_from_files(spark, folder, out_dir=out).collect()}
    assert got == {("age_band", "35-44", "1"), ("age_band", "Unknown", "1"), ("category", "Tech", "2"), ("country", "Peru", "118.0 500 2")}
    rejects = reports.file_report_rejects(spark, out).collect()
    assert [(r["line_no"], r["value"][:5]) for r in rejects] == [(4, "2,n/a")]
    with pytest.raises(Exception, match="malformed number in .*a.csv:4"):
        reports.all_reports_from_files(spark, folder, on_bad_number="fail")


def test_published_worth_outlives_older_corrections(spark):
    """Made-up person: corrected to 200, then valued at 300; the next run only sees the correction again."""
    listed = spark.sql("SELECT 1L AS person_id, 'Ana' AS person_name, 'Tech' AS category, 'Peru' AS country, 100L AS final_worth, TIMESTAMP'2026-01-01 00:00:00Z' AS worth_as_of")
    correction = spark.sql("SELECT 1L AS change_id, 1L AS person_id, 'upsert' AS op, TIMESTAMP'2026-02-01 00:00:00Z' AS changed_at, 'Ana' AS person_name, 'Ore' AS category, 'Peru' AS country, 200L AS final_worth")
    feed = spark.sql("SELECT 1L AS update_id, 1L AS person_id, TIMESTAMP'2026-03-01 00:00:00Z' AS observed_at, 300L AS final_worth")
    first = publication.current_list_of(listed, correction, feed)
    again = publication.current_list_of(first, correction, feed.limit(0)).first()
    assert (again["final_worth"], again["category"]) == (300, "Ore")
