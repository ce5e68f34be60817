"""Data-quality jobs against DuckDB statements and brute-force checks."""

from __future__ import annotations

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from richlens.plans import quality
from tests.comparing import assert_same, duck

CASES = [
    (quality.duplicate_person_ids, quality.DUPLICATE_PERSON_IDS_SQL),
    (quality.dedupe_rich_list, quality.DEDUPE_RICH_LIST_SQL),
    (quality.country_cpi_conflicts, quality.COUNTRY_CPI_CONFLICTS_SQL),
    (quality.missing_value_profile, quality.MISSING_VALUE_PROFILE_SQL),
    (quality.category_spelling_variants, quality.CATEGORY_SPELLING_VARIANTS_SQL),
    (quality.person_identity_clusters, quality.PERSON_IDENTITY_CLUSTERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def _brute_force_clusters(rows):
    import re
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for pid, name, born in rows:
        parent.setdefault(pid, pid)
        if name is None or born is None:
            continue
        key = re.sub(r"\s+", " ", unicodedata.normalize("NFC", name).lower()).strip()
        if key:
            groups.setdefault((key, born), []).append(pid)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {p: find(p) for p in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return sorted((p, r, sizes[r]) for p, r in roots.items())


def test_identity_clusters_match_union_find(spark, odd):
    people = spark.read.parquet(f"{odd}/rich_list.parquet")
    got = sorted(tuple(r) for r in quality.person_identity_clusters_of(people).collect())
    rows = [tuple(r) for r in people.select("person_id", "person_name", "birth_date").collect()]
    assert got == _brute_force_clusters(rows)
    assert any(size > 1 for _, _, size in got)


def test_identity_clusters_chain_links(spark):
    import datetime as dt
    d = dt.date(1960, 1, 1)
    # made-up persons: 3 links to 2 by name and birth date; 2 links to 1 under another spelling
    people = spark.createDataFrame(
        [(1, "Ann  Lee", d), (2, "ann lee", d), (2, "Bo Chan", dt.date(1970, 1, 1)), (3, "BO CHAN", dt.date(1970, 1, 1)),
         (4, "Ann Lee", None), (5, "", d)],
        "person_id bigint, person_name string, birth_date date")
    got = sorted(tuple(r) for r in quality.person_identity_clusters_of(people).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_dedupe_keeps_one_row_per_person(spark, odd):
    out = quality.dedupe_rich_list(spark, odd)
    people = spark.read.parquet(f"{odd}/rich_list.parquet")
    assert out.count() == people.select("person_id").distinct().count()
    assert out.columns == people.columns


def test_profile_has_a_row_per_column(spark, odd):
    prof = quality.missing_value_profile(spark, odd)
    assert prof.count() == 14
    assert prof.where(F.col("column_name") == "person_id").first()["n_null"] == 0


def test_components_settle_on_long_chains(spark, monkeypatch):
    from richlens.operators import components
    rounds = []
    store = components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: rounds.append(name) or store(df, name))
    scrambled = random.Random(5).sample(range(1000), 1000)
    for order in (list(range(999, -1, -1)), scrambled):
        rounds.clear()
        # one chain of a thousand nodes, a separate pair, a loop and an open end
        edges = [*zip(order, order[1:]), (5001, 5000), (6000, 6000), (7000, None)]
        df = spark.createDataFrame(edges, "src bigint, dst bigint")
        got = {r["node"]: r["component"] for r in components.connected_components(df).collect()}
        assert got == {**{n: 0 for n in range(1000)}, 5000: 5000, 5001: 5000, 6000: 6000}
        assert len(rounds) <= 20
