"""List summaries against DuckDB statements of the same results, on the
regular tables and on the copy with nulls and repeated rows."""

from __future__ import annotations

import pytest

from richlens.plans import people
from tests.comparing import assert_same, duck

CASES = [
    (people.age_counts, people.AGE_COUNTS_SQL),
    (people.age_band_counts, people.AGE_BAND_COUNTS_SQL),
    (people.category_counts, people.CATEGORY_COUNTS_SQL),
    (people.country_summary, people.COUNTRY_SUMMARY_SQL),
    (people.sector_summary, people.SECTOR_SUMMARY_SQL),
    (people.sector_share, people.SECTOR_SHARE_SQL),
    (people.share_of_total_worth, people.SHARE_OF_TOTAL_WORTH_SQL),
    (people.merge_sector_summaries, people.SECTOR_SUMMARY_SQL),
    (people.merge_country_summaries, people.COUNTRY_SUMMARY_SQL),
    (people.age_band_worth, people.AGE_BAND_WORTH_SQL),
    (people.country_sector_share, people.COUNTRY_SECTOR_SHARE_SQL),
    (people.self_made_share_by_sector, people.SELF_MADE_SHARE_BY_SECTOR_SQL),
    (people.median_worth_by_sector, people.MEDIAN_WORTH_BY_SECTOR_SQL),
    (people.gini_by_country, people.GINI_BY_COUNTRY_SQL),
    (people.sector_summary_by_country, people.SECTOR_SUMMARY_BY_COUNTRY_SQL),
    (people.richest_per_country, people.RICHEST_PER_COUNTRY_SQL),
    (people.top_richest, people.TOP_RICHEST_SQL),
    (people.top3_per_sector, people.TOP3_PER_SECTOR_SQL),
    (people.age_band_by_sector, people.AGE_BAND_BY_SECTOR_SQL),
    (people.listed_persons_cube, people.LISTED_PERSONS_CUBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_tables(spark, sf, job, sql):
    assert_same(job(spark, sf), duck(sf), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)
