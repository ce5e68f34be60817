"""Exact vector search against all products, and the stages of the corpus pipeline."""

from __future__ import annotations

import numpy as np
from tests.llm.conftest import ODD_TEXTS

import corpus_pipeline
from richlens.llm import vector_search


def test_top_products_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 50)
    draw = np.random.default_rng(3)
    rows = [(k, draw.normal(size=12).round(1).tolist()) for k in range(200)]
    rows += [(200, rows[0][1]), (201, None), (202, [float("nan")] * 12), (203, [None] * 12), (204, []), (210, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    sound, expected = {k: np.floor(256 * np.array(v)) for k, v in rows[:201]}, []
    for q in range(0, 201, 10):
        best = sorted((-int(sound[q] @ v), k) for k, v in sound.items() if k != q)[:5]
        expected += [(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    assert sorted(map(tuple, vector_search.top_products(df, "vec_id % 10 = 0").collect())) == expected
    assert vector_search.top_products(df.limit(0), "vec_id % 10 = 0").count() == 0


def test_repeated_ids_and_large_components(spark):
    draw = np.random.default_rng(4)
    rows = [(k // 2, (draw.normal(size=6) * 3e6).tolist()) for k in range(60)]
    got = vector_search.top_products(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "vec_id % 10 = 0").collect()
    whole, expected = [[int(np.floor(256 * x)) for x in v] for _, v in rows], []
    for q, (name, _) in enumerate(rows):
        if name % 10 == 0:
            best = sorted((-sum(a * b for a, b in zip(whole[q], v)), rows[k][0]) for k, v in enumerate(whole) if k != q)[:5]
            expected += [(name, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_pipeline_stages(spark, sf, table, prose):
    docs = corpus_pipeline.documents(spark, sf)
    leak = " ".join(prose(1, 60)) + " " + spark.read.parquet(f"{sf}/benchmark.parquet").where("length(text) > 150").first()["text"]
    # made-up documents: odd texts, a pair of near copies, a benchmark leak and a credential
    base = prose(2, 200)
    own = table([*ODD_TEXTS, " ".join(base), " ".join(base[:-1] + ["other"]), leak, " ".join(prose(3, 80)) + " password=hunter22x"]) \
        .select("doc_id", "text", "lang", "source", "n_chars")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
    assert ids(stages["language ID"](spark, own, sf)) == set(range(4, 16))
    assert ids(stages["n-gram Jaccard join"](spark, own, sf)) == set(range(1, 16)) - {5, 11, 13}
    assert ids(stages["benchmark decontamination"](spark, own, sf)) == set(range(1, 16)) - {14}
    clean = {r["doc_id"]: r for r in stages["secret scans"](spark, own, sf).collect()}
    assert len(clean) == 15 and clean[15]["text"].endswith(" [secret]") and clean[15]["n_chars"] == len(clean[15]["text"])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, own.limit(0), sf).columns == own.columns, name
    assert 0 < corpus_pipeline.run(spark, sf).count() < docs.count()


def test_repeated_ids_lose_only_copies_and_leaks(spark, sf, table, prose):
    stages = dict(corpus_pipeline.STAGES)
    first, other, third = (" ".join(prose(k, 80)) for k in (11, 12, 13))
    leak = " ".join(prose(14, 60)) + " " + spark.read.parquet(f"{sf}/benchmark.parquet").where("length(text) > 150").first()["text"]
    # made-up documents: 1 is a repeated row; 3 names a copy of 2 and a clean text; 4 names a leak and a clean text
    rows = [(1, first), (1, first), (3, other), (2, other), (3, third), (4, leak), (4, "clean words only")]
    docs = spark.createDataFrame([(k, text, "en", None, len(text)) for k, text in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    left = lambda name: sorted((r["doc_id"], r["text"]) for r in stages[name](spark, docs, sf).collect())
    assert left("n-gram Jaccard join") == sorted([(1, first), (2, other), (3, third), (4, leak), (4, "clean words only")])
    assert left("benchmark decontamination") == sorted(x for x in rows if x[1] != leak)


def test_without_language_labels_all_texts_with_letters_stay(spark, sf, table):
    docs = table([*ODD_TEXTS, "123 !?"], lang=None).select("doc_id", "text", "lang", "source", "n_chars")
    kept = dict(corpus_pipeline.STAGES)["language ID"](spark, docs, sf)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(range(4, 12))
