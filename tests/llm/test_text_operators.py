"""Operators on whole texts against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import cProfile
import hashlib
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tests.llm.conftest import ODD_TEXTS
from pyspark.sql import functions as F

from richlens.llm import (chat_format, containment, grammar_files, jaccard_join, language_id, quality, secret_scan, sentence_pieces, separator_scan,
                          words)
from richlens.llm.piece_codes import byte_level_codes
from richlens.llm.queries import tokenizer_path
from richlens.session import new_output_dir


def word_runs(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + width]) for k in range(max(1, len(found) - width + 1))} if found else set()


def expected_groups(texts, width, percent):
    sets, group = [word_runs(t, width) for t in texts], list(range(1, len(texts) + 1))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group), 1)}


def test_shingles_equal_word_runs():
    assert [len(s) for s in words.text_shingles(pa.array(ODD_TEXTS, pa.string()), 4)] == [len(word_runs(t, 4)) for t in ODD_TEXTS]


@pytest.mark.parametrize("tile", [2048, 8])
def test_jaccard_groups_equal_brute_force(table, prose, monkeypatch, tile):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", tile)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 2)
    texts = list(ODD_TEXTS)
    for family in range(3):
        base = prose(family, 120)
        for copy in range(20):  # near copies on both sides of the limit
            changed = list(base)
            for k in range(copy % 6):
                changed[(copy * 17 + k * 23) % 120] = f"new{copy}x{k}"
            texts.append(" ".join(changed))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.jaccard_groups(table(texts), 4, 85).collect()}
    assert got == expected_groups(texts, 4, 85)


def test_texts_of_one_template_are_not_all_compared(table, prose, monkeypatch):
    """Letters that share 70 percent of their words: the copies sent to tiles grow with the letters, not with their square."""
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 32)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 2)
    sent, linked = [], jaccard_join._linked
    monkeypatch.setattr(jaccard_join, "_linked", lambda docs, members, *rest: sent.append(members.count()) or linked(docs, members, *rest))
    template = prose(99, 140)
    moved = []
    for letters in (200, 400):
        texts = [" ".join([*template, *prose(k, 60)]) for k in range(letters)]
        texts += [text + " postscript" for text in texts[::4]]
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.jaccard_groups(table(texts), 4, 85).collect()}
        assert got == expected_groups(texts, 4, 85)
        moved.append(sum(sent))
        sent.clear()
    assert moved[1] <= 2.2 * moved[0] and moved[1] <= 2 * len(texts)


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_texts_share_a_rare_shingle(table, prose, percent):
    base = prose(5, 200)
    texts = [" ".join([*base[k:], *prose(k, k)]) for k in range(0, 40, 4)]
    rows = table(texts).withColumnRenamed("doc_id", "node")
    rare, sets = {}, [word_runs(t, 4) for t in texts]
    for r in jaccard_join.rare_shingles(rows, 4, percent).collect():
        rare.setdefault(r["node"], set()).add(r["shingle"])
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            assert rare[a + 1] & rare[b + 1]


def test_jaccard_groups_of_no_documents(table, spark):
    assert jaccard_join.jaccard_groups(table(["a"]).limit(0), 4, 85).count() == 0


def test_tile_links_keep_groups_connected():
    base = np.arange(100, dtype=np.uint64)
    sets = [base, base[:97], base[3:], base[:40], np.arange(500, 600, dtype=np.uint64)]
    links = jaccard_join.tile_links(sets, np.arange(5), np.ones(5, bool), 85)
    assert {frozenset(x) for x in links} <= {frozenset(x) for x in combinations(range(3), 2)} and len(links) == 2


def test_contained_items(table, prose, spark):
    item, other = prose(50, 40), prose(51, 30)
    long = prose(52, 5000)
    texts = [*ODD_TEXTS, " ".join(long[:2000] + item + long[2000:]), " ".join(long[:99] + [w.upper() for w in item[:37]] + long[99:]),
             " ".join(long[:50] + item[:20] + long[50:]), " ".join(long)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, ""), (5, "one")], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]) for r in containment.contained_items(table(texts), items).collect()}
    assert got == {(12, 1), (13, 1), (4, 5), (5, 5)}
    assert containment.contained_items(table(texts), items.limit(0)).count() == 0


def test_short_items_inside_long_documents(table, prose, spark):
    long = prose(53, 3000)
    item = ["Quick", "zebra", "jumps", "high"]
    texts = [" ".join(long[:1500] + item[:n] + long[1500:]) for n in range(5)] + ["zebra quick", None]
    items = spark.createDataFrame([(n, " ".join(item[:n])) for n in range(5)], "item_id bigint, text string")
    got = {tuple(r) for r in containment.contained_items(table(texts), items).collect()}
    assert got == {(n + 1, k, 1, 1) for n in range(5) for k in range(1, n + 1)} | {(6, 1, 1, 1)}


@pytest.mark.parametrize("size", [1, 2, 5, 33, 400])
def test_an_item_at_the_limit_keeps_a_minimum_hash(size):
    item = np.sort(np.random.default_rng(size).integers(0, 1 << 63, size).astype(np.uint64))
    assert len(containment.minimum_hashes(item, 80)) > size - -(-size * 80 // 100) or size == len(containment.minimum_hashes(item, 80))


def test_token_files_read_back(spark, table, prose, vocabulary, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(grammar_files, "SHARD_TOKENS", 3000)
    texts = [*ODD_TEXTS, *(" ".join(prose(k % 7, 300)) for k in range(30))]
    path = new_output_dir(spark, "token_files")
    grammar_files.write_token_files(table(texts), path, vocabulary("byte_bpe_50k.json"))
    library, start, expected = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), 0, []
    for k, text in enumerate(texts, 1):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        expected.append((k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, grammar_files.read_documents(spark, path).collect())) == expected


@pytest.mark.parametrize("ids", [[], [5], [7] * 1001, [1, 2] * 50, list(range(300)) * 9])
def test_any_range_of_a_grammar_expands(ids):
    ids = np.array(ids, np.int64)
    made = grammar_files.compress(ids, 1 << 17)
    for start, stop in [(0, len(ids)), (len(ids) // 3, len(ids) // 2), (len(ids) // 2, len(ids))]:
        assert (grammar_files.expand(*made, 1 << 17, start, stop) == ids[start:stop]).all()


def test_separator_scan_stitches_blocks(spark):
    folder = new_output_dir(spark, "flat")
    # ids by hand: the last document has no end, one is empty, one spans several blocks; 0 is the end id
    ids = [5, 6, 0, 0, *[9] * 23, 0, 8, 7]
    content = np.array(ids, "<u2").tobytes()
    spark.createDataFrame([(bytearray(content[:-1]),)], "v binary").select(F.col("v").cast("string")).coalesce(1).write.option("lineSep", "\0").text(folder)
    got = separator_scan.document_lengths(spark, folder, block_tokens=4).sort("document").drop("file").collect()
    assert [tuple(r) for r in got] == [(0, 0, 3, True), (1, 3, 1, True), (2, 4, 24, True), (3, 28, 2, False)]


@pytest.mark.parametrize("end_id,token_type", [(0, "<u2"), (0, "<u4"), (50257, ">u2"), (10, "<u2"), (0x0A0A, "<u2"), (0xBBEF, "<u2")])
def test_separator_scan_reads_a_large_file_in_parts(spark, end_id, token_type):
    """Made-up ids in one file, cut at odd bytes; the first two begin with a byte order mark."""
    folder, draw = new_output_dir(spark, "flat"), np.random.default_rng(end_id)
    ids = np.array([0xBBEF, 0x0ABF, *draw.choice([end_id, 10, 0x0A00, 0x0A0A, 81, 0x5100, 7, 300], 60_000), 5]).astype(token_type)
    spark.createDataFrame([(bytearray(ids.tobytes()[:-1]),)], "v binary").select(F.col("v").cast("string")).coalesce(1) \
        .write.option("lineSep", chr(ids.tobytes()[-1])).text(folder)
    stops = [*(np.flatnonzero(ids == end_id) + 1).tolist(), len(ids)]
    expected = [(k, a, b - a, b < len(ids)) for k, (a, b) in enumerate(zip([0, *stops], stops))]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
    try:
        got = separator_scan.document_lengths(spark, folder, end_id, token_type, block_tokens=500)
        assert [tuple(r) for r in got.sort("document").drop("file").collect()] == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_sentence_pieces_equal_the_library(table, vocabulary):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    texts = [*ODD_TEXTS, " leading", "trailing ", "two  spaces", "a\u2581b"]
    ids = sentence_pieces.encode(table(texts), vocabulary("piece_bpe_32k.model"))
    rows = sentence_pieces.decode(ids, vocabulary("piece_bpe_32k.model"), text_col="decoded").sort("doc_id").collect()
    assert [r["ids"] for r in rows] == [model.encode(t or "") for t in texts]
    assert [r["decoded"] == (r["text"] or "") for r in rows] == [True] * (len(texts) - 1) + [False]


def test_stored_ids_become_texts(spark, vocabulary):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    texts = ["plain words", "É 日本 😀", "", None]
    ids = spark.createDataFrame([(k, None if t is None else model.encode(t)) for k, t in enumerate(texts)], "doc_id bigint, ids array<int>")
    rows = sentence_pieces.decode(ids, vocabulary("piece_bpe_32k.model")).sort("doc_id").collect()
    assert [r["text"] for r in rows] == texts


def test_language_of_held_out_documents(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    learned = docs.where("doc_id % 3 <> 1")
    rows = language_id.identify(docs, learned).where("doc_id % 3 = 1").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97


def test_language_of_odd_texts(table):
    docs = table([*ODD_TEXTS, "123 !?"])
    rows = {r["doc_id"]: r for r in language_id.identify(docs, docs).collect()}
    assert {k for k, r in rows.items() if r["lang_pred"] == "und"} == {1, 2, 3, 12}
    assert all(0 <= r["lang_score"] <= 1 and r["id"] == "x" for r in rows.values())
    assert {r["lang_pred"] for r in language_id.identify(docs, docs.limit(0)).collect()} == {"und"}


def test_secrets(table, prose):
    # made-up credentials
    key, code = "AKIA" + "ABCD" * 5, "0123456789abcdef" * 2
    texts = [*ODD_TEXTS, f'é password = "hunter22x", {key} é', f"token: {code}", "secret=abc", *(" ".join([*prose(k, 30), f"api_key={code}{k}", *prose(k + 9, 30)]) for k in range(20))]
    found = secret_scan.find_secrets(table(texts)).withColumn("clean", secret_scan.without_secrets(F.col("text"), F.col("secrets")))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert [tuple(s) for s in rows[12]["secrets"] if s["kind"] != "model"] == [("assign", 2, 23), ("access", 26, 50)]
    assert rows[12]["clean"] == 'é [secret]", [secret] é'
    assert [tuple(s) for s in rows[13]["secrets"] if s["kind"] != "model"] == [("assign", 0, 39), ("hex", 7, 39)]
    assert rows[13]["clean"] == "[secret]"
    assert all(rows[k]["clean"] == text and not rows[k]["secrets"] for k, text in enumerate(ODD_TEXTS, 1))


def test_credentials_outside_the_patterns(table, prose):
    # made-up credentials and addresses
    codes = ["Zk93mQx7Lp2VbT8sWn4RfYd6", "live_8fJ2kQ0zLmX5vB7nR3tY", "QX7P-2M9K4T-ZL83VN-55RD"]
    plain = [" ".join([*prose(k, 60), f"anna.{k}@mail.example.com", "https://example.com/news/today", "2024-05-17", *prose(k + 500, 60)]) for k in range(60)]
    hidden = [" ".join([*prose(k, 8), "use", code, *prose(k + 50, 8)]) for k, code in enumerate(codes)]
    rows = secret_scan.find_secrets(table([*plain, *hidden, "hunter " + codes[0]])).orderBy("doc_id").collect()
    assert [r["text"][s["start"] : s["end"]] for r in rows for s in r["secrets"]] == [*codes, codes[0]]


def test_viterbi_equals_full_decoding():
    draw = np.random.default_rng(1)
    for _ in range(200):
        scores, moves = draw.normal(0, 2, (draw.integers(1, 40), 3)) + [3, 0, 0], draw.normal(0, 1, (3, 3))
        best, steps = scores[0], []
        for row in scores[1:]:
            steps.append((best[:, None] + moves).argmax(axis=0))
            best = (best[:, None] + moves).max(axis=0) + row
        tags = [int(best.argmax())]
        for step in reversed(steps):
            tags.append(int(step[tags[-1]]))
        assert secret_scan.viterbi(scores, moves).tolist() == tags[::-1]


def test_quality_of_held_out_documents(spark, sf):
    docs, labels = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "labels"))
    scores = quality.quality_scores(docs, labels.where("doc_id % 5 <> 0")).join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    good, bad = ([r["score"] for r in scores if r["quality"] == q] for q in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) > 0.85


def test_quality_without_labels_or_words(table, spark):
    rows = quality.quality_scores(table(ODD_TEXTS), spark.createDataFrame([], "doc_id bigint, quality int")).collect()
    assert len(rows) == len(ODD_TEXTS) and {r["score"] for r in rows} == {0.5}


def test_conversations_read_back(spark):
    # made-up turns with control strings, missing values and a repeated row
    turns = [(1, 0, "user", "\\### <turn x>\n</turn>"), (1, 1, "assistant", "\\</turn> ok \\"), (1, 2, "assistant", None), (2, None, None, "é😀"),
             (2, 1, "a>\nb", "t"), (2, 1, "a>\nb", "t"), (3, 0, "assistant", "plain")]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id bigint, turn bigint, role string, text string, formatted string")
    rows = {r["conv_id"]: r for r in chat_format.conversation_digests(df).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        assert tuple(rows[conv])[1:5] == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(learned), digest(learned))
    assert chat_format.format_conversations(df.limit(0)).count() == 0


def test_regular_long_words_have_hashes_of_their_own():
    """Two words of 2048 letters that no polynomial modulo a power of two tells apart."""
    signs = [k.bit_count() & 1 for k in range(2048)]
    pair = ["".join("ab"[s] for s in signs), "".join("ba"[s] for s in signs)]
    first, second = words.text_shingles(pa.array(pair), 4)
    assert len(first) == len(second) == 1 and first[0] != second[0]


def test_new_words_take_few_steps_to_encode():
    """Made-up words, all different: apart from the tokenizer's merges, Python does only a few steps for each."""
    from tokenizers import Tokenizer

    draw = random.Random(8)
    text = " ".join("".join(draw.choices("abcdefghijÉßőÀɏ", k=9)) + draw.choice(["", ",", "."]) for _ in range(4000))
    texts, codes, steps = pa.array([text]), byte_level_codes(tokenizer_path("byte_bpe_50k.json")), cProfile.Profile()
    ids = steps.runcall(lambda: np.concatenate(list(codes.encode(texts))))
    assert ids.tolist() == Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert sum(entry.callcount for entry in steps.getstats()) < 8 * 4000


def test_a_word_is_encoded_once_whatever_stands_beside_it(monkeypatch):
    """Made-up words, each behind a line feed or a space and before different signs."""
    from tokenizers import Tokenizer

    words_used, signs, passed = ["plain", "Éçé", "oőö", "naïvely"], ["", ",", ".", "!!", "$$$", ");", "'s", "×,", "<|endoftext|>", "|"], []
    text = "".join(border + word + sign for sign in signs for word in words_used for border in " \n")
    codes = byte_level_codes(tokenizer_path("byte_bpe_50k.json"))
    codes._forget()
    encode = codes.encode_strings
    monkeypatch.setattr(codes, "encode_strings", lambda strings: passed.extend(strings) or encode(strings))
    ids = np.concatenate(list(codes.encode(pa.array([text]))))
    assert ids.tolist() == Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    for word in words_used:
        assert not {border + word + sign for sign in signs[1:6] for border in " \n"} & {*passed}
        assert passed.count(word) == passed.count(" " + word) == 1


def test_a_repeated_symbol_is_expanded_once(monkeypatch):
    ids, expanded, inner = np.tile(np.arange(64), 500), [], grammar_files._expanded
    rules, lengths, symbols = grammar_files.compress(ids, 1 << 17)
    monkeypatch.setattr(grammar_files, "_expanded", lambda rules, made, first_free: expanded.extend(made) or inner(rules, made, first_free))
    assert (grammar_files.expand(rules, lengths, symbols, 1 << 17) == ids).all()
    assert len(expanded) == len({*expanded}) <= len(rules)
