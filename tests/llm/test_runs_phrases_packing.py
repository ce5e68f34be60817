"""Periodic runs, phrases and packed sequences against brute force."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from richlens.llm import periodic_runs, phrase_mining, sequence_packing
from richlens.llm.queries import run_digests, tokenizer_path
from tests.llm.conftest import ODD_TEXTS


def all_runs(words, least=12):
    """(start, end, period) of every run, by trying every period from every place."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((*place, period) for place, period in found.items())


def thue_morse(n):
    return [k.bit_count() & 1 for k in range(n)]


def drawn_words(seed):
    """Made-up word numbers with repeating stretches laid over each other."""
    draw = random.Random(seed)
    words = [draw.randrange(draw.choice([1, 2, 3, 5, 30])) for _ in range(draw.randint(0, 120))]
    for _ in range(draw.randint(0, 3) if len(words) > 3 else 0):
        period, start = draw.randint(1, len(words) // 4 + 1), draw.randrange(len(words))
        for k in range(start + period, draw.randint(start, len(words))):
            words[k] = words[k - period]
    return words


def test_runs_equal_brute_force():
    fibonacci = [0, 1]
    while len(fibonacci) < 300:
        fibonacci = fibonacci + fibonacci[: len(fibonacci) * 21 // 34]
    for words in ([], [1], [1] * 11, [1] * 12, [1] * 300, thue_morse(400), fibonacci, *map(drawn_words, range(400))):
        assert [tuple(map(int, r)) for r in periodic_runs.runs_of_words(np.array(words, np.int64))] == all_runs(words)


def test_long_run_has_few_symbols():
    borders, places, rules = periodic_runs.grammar(np.arange(1 << 16) % 5)
    assert len(borders) < 200 and len(places) < 1 << 16


def test_periodic_runs_of_texts(table, prose):
    texts = [*ODD_TEXTS[:6], "a b " * 3000, " ".join(prose(5, 30) * 4), " ".join([*prose(6, 9), *prose(7, 6) * 3, *prose(8, 9)])]
    rows = {r["doc_id"]: r for r in periodic_runs.periodic_runs(table(texts)).collect()}
    assert rows[1]["id"] == "x" and len(rows) == len(texts)
    for k, text in enumerate(texts, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 6000, 2)] if k == 7 else all_runs(words)
        assert [(r["start"], r["start"] + r["length"], r["period"]) for r in rows[k]["runs"]] == runs
        dropped = {i for start, end, period in runs for i in range(start + period, end)}
        assert rows[k]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert rows[9]["collapsed"].split() == [*prose(6, 9), *prose(7, 6), *prose(8, 9)]
    digests = {r["doc_id"]: r for r in run_digests(table(texts)).collect()}
    assert tuple(digests[7])[1:6] == (1, 0, 6000, 2, 3_000_000) and tuple(digests[1])[1:6] == (0, None, None, None, None)
    assert periodic_runs.periodic_runs(table(["a"]).limit(0)).count() == 0


def expected_phrases(rows, least, most):
    counts, totals, expected = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(words[i : i + k] for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and own[p[i:j]] == a}
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, cut = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        expected += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                     for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(expected)


@pytest.mark.parametrize("parts", [1, 10_000])
def test_phrases_equal_brute_force(spark, monkeypatch, parts):
    """Whether the sample holds all texts or none, the result is the same."""
    monkeypatch.setattr(phrase_mining, "SAMPLE_PARTS", parts)
    draw = random.Random(4)
    words = ["Alpha", "beta", "gamma", "delta", "É", "new york", "x-1"]
    rows = [(" ".join(draw.choice(words) + draw.choice(["", "", "", ",", ".\n", " \t"]) for _ in range(40)), draw.choice(["en", "de", None, "und"])) for _ in range(60)]
    rows += [("one fixed phrase of six words", "en")] * 9 + [(None, "en"), ("", "fr"), (" . ,", "fr")]
    docs = spark.createDataFrame([(k, *row, "x") for k, row in enumerate(rows)], "doc_id bigint, text string, lang string, phrase string")
    got = phrase_mining.collocations(docs, least=8, most=25).collect()
    assert sorted(map(tuple, got)) == expected_phrases(rows, 8, 25)


def test_rare_phrases_are_not_counted_one_by_one(spark, table, prose):
    """Made-up texts of 100 frequent words whose pairs are nearly all rare."""
    draw, words = random.Random(3), prose(1, 100)
    texts = table([" ".join(draw.choices(words, k=200)) for _ in range(100)]).select("lang", "text")
    likely = phrase_mining._full_buckets(texts, 60)
    counts = phrase_mining._counted(texts, spark.sparkContext.broadcast(likely), likely)
    assert 80 < counts.where("n >= 60").count() <= counts.count() < 200


def test_each_phrase_is_written_out_about_once(spark, table, prose):
    """Made-up texts of the same few words in eight partitions: every task meets every phrase."""
    draw, words = random.Random(5), prose(1, 30)
    texts = table([" ".join(draw.choices(words, k=300)) for _ in range(160)]).select("lang", "text").repartition(8).localCheckpoint()
    likely = phrase_mining._full_buckets(texts, 20)
    hashes = phrase_mining._counted(texts, spark.sparkContext.broadcast(likely), likely).where("n >= 20").localCheckpoint()
    written = phrase_mining._texts_of(texts, hashes)
    assert hashes.count() > 800 and written.join(hashes, "key").select("key").distinct().count() == hashes.count()
    assert written.count() < 1.1 * hashes.count()


def test_bucket_lists_follow_the_texts_not_the_tasks(table, prose):
    """Made-up texts in few and in many partitions: the lists hold the same phrases and take about the same room."""
    texts = table([" ".join(prose(k, 400)) for k in range(64)]).select("lang", "text")
    sizes = [phrase_mining._bucket_lists(texts.repartition(n), 10_000, 24).selectExpr("sum(n)", "sum(octet_length(places))").first() for n in (1, 16)]
    assert sizes[0][0] == sizes[1][0] and sizes[1][1] < 4 * sizes[1][0]


def test_one_pass_counts_all_phrases_near_the_limit(table, monkeypatch):
    """Made-up texts of 8000 words that occur 100 times each: the sample misses none of them."""
    passes, counted = [], phrase_mining._counted
    monkeypatch.setattr(phrase_mining, "_counted", lambda *given: passes.append(1) or counted(*given))
    words = [f"w{k}" for k in range(8000)] * 100
    random.Random(6).shuffle(words)
    found = phrase_mining.frequent_phrases(table([" ".join(words[k : k + 1000]) for k in range(0, len(words), 1000)]), 100)
    assert found.where("size = 1").count() == 8000 and len(passes) == 1


def test_phrases_of_no_documents(table):
    assert phrase_mining.collocations(table(["a"]).limit(0)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    counts = spark.createDataFrame([("en", 0, "", 9 * 10**15), ("en", 1, "a", 4 * 10**12 + 1), ("en", 1, "b", 3 * 10**12 + 7), ("en", 2, "a b", 2 * 10**12 + 3)],
                                   "lang string, size int, phrase string, f bigint")
    monkeypatch.setattr(phrase_mining, "frequent_phrases", lambda *_: counts)
    row = phrase_mining.collocations(counts).first()
    assert row["score"] == 1000 * (2 * 10**12 + 3) * 9 * 10**15 // ((4 * 10**12 + 1) * (3 * 10**12 + 7))


def test_best_fit_fills_every_slot_once():
    draw = random.Random(5)
    for room in (10, 64):
        counts = Counter(draw.randint(1, room) for _ in range(500))
        used: dict[int, list] = defaultdict(list)
        slots = sequence_packing.best_fit(counts, room)
        for length, count in counts.items():
            own = sorted(s[1:] for s in slots.tolist() if s[0] == length)
            for rank in range(count):
                first_rank, each, first, offset = max(s for s in own if s[0] <= rank)
                past = rank - first_rank
                used[first + past // each].append((offset + past % each * length, length))
        for places in used.values():
            ends = [a + n for a, n in sorted(places)]
            assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= room
        assert len(used) <= -(-sum(k * n for k, n in counts.items()) // room) * 1.05 + 1


def test_packed_sequences_hold_all_ids(table, prose):
    from tokenizers import Tokenizer

    texts = [*ODD_TEXTS, *[" ".join(prose(k, 20 + 37 * k)) for k in range(40)]]
    library, room = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), 256
    rows = sequence_packing.packed_sequences(table(texts), tokenizer_path("byte_bpe_50k.json"), room).collect()
    expected = set()
    for k, text in enumerate(texts, 1):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range((len(ids) - 1) % room + 1, len(ids) + 1, room)]
        expected |= {(k, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    assert {tuple(r)[:5] for r in rows} == expected and len(rows) == len(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= room
    assert len(sequences) <= 1.02 * sum(r["length"] for r in rows) / room + 1
    assert sequence_packing.packed_sequences(table(["a"]).limit(0), tokenizer_path("byte_bpe_50k.json")).count() == 0
