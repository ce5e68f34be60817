"""Secrets in whole texts: fixed patterns, and a conditional random field for what they miss.

The patterns find assignments to secret-like names, access keys and long
hexadecimal strings.  A linear-chain conditional random field tags the words
between white space as begin, inside or outside of a secret, from each word's
shape, its neighbours and the make-up of the whole text.  It learns from a
bounded sample of texts: from words around the patterns' findings, from random
credentials of other shapes put into some of these texts, half of them without
any telling word before them, and from words without secrets.  It decodes every
text with the Viterbi algorithm.  Its spans are added; the patterns' stay.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from richlens.llm.id_sets import drawn
from richlens.llm.words import byte_flags, counts_per_text, slices, span_hashes, word_spans

KINDS = ("assign", "access", "hex", "model")
# pattern, the group whose length counts, and the least length
PATTERNS = (
    (re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    (re.compile(rb"AKIA[A-Z0-9]+"), 0, 20),
    (re.compile(rb"[0-9a-f]{24,}"), 0, 24),
)
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key", "key", "credential", "auth")
SAMPLE_TEXTS = 10_000
# Stretches of words to learn from, of each kind: around findings, around random credentials, and without secrets.
SAMPLE_WINDOWS = 1000
WINDOW = 12
WINDOWS_PER_TEXT = 4
EPOCHS, RATE, DECAY = 120, 0.5, 1e-3
LEAST_BYTES = 6
FOUND, PLANTED, CLEAN = range(3)
# What random credentials are made of, and the words that may stand before them.
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789abcdefghijklmnopqrstuvwxyz0123456789+/_-", np.uint8)
_ALPHABETS = (_LETTERS[:36], _LETTERS[:72], _LETTERS)
_LEADS = (b"password ", b"key ", b"api key: ", b"Bearer ", b"login ", b"credential = ", b"auth: ")
OUTSIDE, BEGIN, INSIDE = range(3)
_CLASSES = [byte_flags(x) for x in (b"0123456789", b"0123456789abcdef", bytes(range(65, 91)), bytes(range(97, 123)), b"+/_=-", b"=:", b"@")]
_VISIBLE = ~byte_flags(b" \t\n\v\f\r")
_TRIMMED = b"\"'`.,;:()[]{}<>"


def pattern_spans(text: bytes) -> list[tuple[int, int, int]]:
    """(start, end, kind) in bytes of the patterns' findings, each kind left to right without overlap."""
    return sorted((m.start(), m.end(), kind) for kind, (pattern, group, least) in enumerate(PATTERNS)
                  for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least)


def word_features(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row per word: shape, neighbouring words and make-up of its text."""
    length = (ends - starts).astype(float)
    digits, hexes, upper, lower, symbols, signs, ats = (np.add.reduceat(flags[data], starts, dtype=np.int64) / length for flags in _CLASSES)
    names = np.array([w + tail for w in KEYWORDS for tail in ("", ":", "=", '":')])
    known = span_hashes(*_joined(names), fold_case=True)
    named = np.isin(span_hashes(data, starts, ends, fold_case=True), known)
    sign = (signs > 0) & (length <= 3)
    texts = np.repeat(np.arange(len(offsets) - 1), counts_per_text(starts, offsets))
    before = lambda x, k: np.concatenate([np.zeros(min(k, len(x))), np.where(texts[k:] == texts[:-k], x[:-k], 0)])
    share = lambda x: (np.bincount(texts, x * length, len(offsets) - 1) / np.maximum(np.bincount(texts, length, len(offsets) - 1), 1))[texts]
    mixed_shape = (digits > 0) & (upper + lower > 0) & (length >= 8)
    return np.stack([np.ones(len(length)), np.minimum(length, 64) / 32, length >= 16, digits, upper, mixed_shape, (hexes > 0.9) & (length >= 16),
                     mixed_shape & (upper > 0) & (lower > 0) & (length >= 16), (symbols > 0) & mixed_shape, named, sign, (signs > 0) & (length > 8),
                     before(named, 1), before(sign, 1), before(named, 2), before(sign & (before(named, 1) > 0), 1),
                     share(digits), share(upper), ats > 0], axis=1).astype(np.float32)


def _joined(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([len(w) for w in words])
    return np.frombuffer("".join(words).encode(), np.uint8), ends - [len(w) for w in words], ends


def _tags(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """Tags of a text's words under the patterns' spans."""
    tags = np.zeros(len(starts), np.int64)
    for start, end, _ in reversed(spans):
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(starts, end, "left")
        tags[first:last] = INSIDE
        tags[first] = BEGIN
    return tags


def random_credential(draw: np.random.Generator) -> tuple[bytes, bytes]:
    """Words before a credential, none half of the time, and the credential."""
    body = draw.choice(_ALPHABETS[draw.integers(3)], draw.integers(16, 45)).tobytes()
    prefix = draw.choice(_LETTERS[36:62], 3).tobytes() + b"_" if draw.random() < 0.3 else b""
    return (_LEADS[draw.integers(len(_LEADS))] if draw.random() < 0.5 else b""), prefix + body


def _planted(text: bytes) -> tuple[bytes, tuple[int, int, int]]:
    """``text`` with a random credential between two of its words, and where it stands; a text always gets the same one."""
    draw = np.random.default_rng(zlib.crc32(text))
    at = text.find(b" ", int(draw.integers(len(text) + 1)))
    lead, secret = random_credential(draw)
    before = (text[:at] if at >= 0 else text) + b" " + lead
    return before + secret + (text[at:] if at >= 0 else b""), (len(before), len(before) + len(secret), KINDS.index("model"))


def _windows(features: np.ndarray, tags: np.ndarray, kind: int) -> Iterator[tuple[bytes, bytes, int]]:
    """Stretches of words around secrets of a text, and of a text as it came also around its longest
    word or its middle, if no word there is a secret or looks like a random credential.  Each word
    has one more feature, which marks the places after the end of a short text."""
    size = 2 * WINDOW + 1
    doubtful = (tags != OUTSIDE) | (features[:, 7] > features[:, -1])
    centres = [(at, kind) for at in np.flatnonzero(tags == BEGIN)[:WINDOWS_PER_TEXT]]
    if kind == FOUND:
        longest = int(np.argmax(np.where(doubtful, -1, features[:, 1] + features[:, 3])))
        centres.append((longest if len(tags) % 2 else len(tags) // 2, CLEAN))
    for at, own in centres:
        first = max(0, min(at - WINDOW, len(tags) - size))
        if own == CLEAN and doubtful[first : first + size].any():
            continue
        part, rows, own_tags = features[first : first + size], np.zeros((size, features.shape[1] + 1), np.float32), np.zeros(size, np.int64)
        rows[: len(part), :-1], rows[len(part) :, -1], own_tags[: len(part)] = part, 1, tags[first : first + size]
        yield rows.tobytes(), own_tags.tobytes(), own


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit(features: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Emission weights (features x 3) and transitions (3 x 3) that make the tags of
    equally long windows likeliest, by gradient steps on the field's log-likelihood."""
    count, length, width = features.shape
    emission, moves = np.zeros((width, 3)), np.zeros((3, 3))
    true = np.eye(3)[tags]
    true_moves = np.einsum("nti,ntj->ij", true[:, :-1], true[:, 1:])
    seen = [np.zeros((width, 3)), np.zeros((3, 3))]
    for _ in range(EPOCHS):
        scores = features @ emission
        ahead, back = np.zeros((length, count, 3)), np.zeros((length, count, 3))
        ahead[0] = scores[:, 0]
        for t in range(1, length):
            ahead[t] = scores[:, t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            back[t] = _log_sum(moves + (scores[:, t + 1] + back[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        chances = np.exp(ahead + back - total[:, None]).transpose(1, 0, 2)
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores.transpose(1, 0, 2)[1:] + back[1:])[:, :, None, :] - total[:, None, None])
        slopes = (np.einsum("ntf,nts->fs", features, true - chances) / count - DECAY * emission, (true_moves - pairs.sum((0, 1))) / count - DECAY * moves)
        for weights, slope, past in zip((emission, moves), slopes, seen):
            past += slope**2
            weights += RATE * slope / np.sqrt(past + 1e-8)
    return emission, moves


def viterbi(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The likeliest tags of one text.

    Words are left outside without decoding where no stretch of other tags can
    pay off: each word's best gain over ``outside`` bounds what such a stretch
    collects, so it cannot reach further from a gaining word than all gains together carry it.
    """
    tags = np.zeros(len(scores), np.int64)
    gains = scores[:, 1:].max(axis=1) - scores[:, 0] + 2 * (moves.max() - moves[0, 0])
    rising = np.flatnonzero(gains >= 0)
    if not len(rising):
        return tags
    reach, loss = gains[rising].sum(), np.cumsum(np.maximum(-gains, 0))
    firsts, lasts = np.searchsorted(loss, loss[rising] - reach, "left"), np.searchsorted(loss, loss[rising] + reach, "right")
    breaks = np.flatnonzero(np.append(True, firsts[1:] > np.maximum.accumulate(lasts)[:-1]))
    for a, b in zip(firsts[breaks], np.append(np.maximum.accumulate(lasts)[breaks[1:] - 1], lasts.max())):
        best, steps = scores[a] + (moves[OUTSIDE] if a else 0), []
        for row in scores[a + 1 : b]:
            paths = best[:, None] + moves
            steps.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tag = int((best + (moves[:, OUTSIDE] if b < len(scores) else 0)).argmax())
        for at in range(b - 1, a - 1, -1):
            tags[at] = tag
            tag = int(steps[at - a - 1][tag]) if at > a else tag
    return tags


def _examples(texts: list[bytes], spans: list[list[tuple[int, int, int]]], kind: int) -> Iterator[tuple[bytes, bytes, int]]:
    """The stretches to learn from in texts with known secrets."""
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    starts, ends = word_spans(data, offsets)
    if len(starts):
        features, bounds = word_features(data, offsets, starts, ends), np.searchsorted(starts, offsets)
        for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if b > a:
                yield from _windows(features[a:b], _tags(starts[a:b] - offsets[k], ends[a:b] - offsets[k], spans[k]), kind)


def _learned(docs: DataFrame, id_col: str, text_col: str) -> tuple[np.ndarray, np.ndarray] | None:
    """The field's weights, from ``SAMPLE_TEXTS`` texts drawn by a hash of their ids and at
    most ``SAMPLE_WINDOWS`` stretches of words of each kind in them, drawn by a hash as well."""
    chosen = drawn(docs, id_col, SAMPLE_TEXTS, "secrets").select(id_col)
    kind_of_row = "features binary, tags binary, kind int"

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                changed = [_planted(text) for text in texts if text and zlib.crc32(text) % 4 == 0]
                found = [*_examples(texts, [pattern_spans(text) for text in texts], FOUND),
                         *_examples([text for text, _ in changed], [sorted([*pattern_spans(text), span]) for text, span in changed], PLANTED)]
                yield pa.RecordBatch.from_pylist([{"features": x, "tags": y, "kind": kind} for x, y, kind in found],
                                                 pa.schema([("features", pa.binary()), ("tags", pa.binary()), ("kind", pa.int32())]))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 2 * WINDOW + 1
        rows = [(np.frombuffer(a, np.float32).reshape(size, -1), np.frombuffer(b, np.int64)) for batch in batches for a, b in zip(*(c.to_pylist() for c in batch.columns[:2]))]
        if rows:
            emission, moves = fit(np.stack([x for x, _ in rows]), np.stack([y for _, y in rows]))
            yield pa.RecordBatch.from_arrays([pa.array([emission[:-1].tobytes()]), pa.array([moves.tobytes()])], ["emission", "moves"])

    windows = docs.join(F.broadcast(chosen), id_col).select(F.col(text_col).cast("string")).mapInArrow(examples, kind_of_row)
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("features"), "features", "tags"))
    kept = windows.withColumn("place", place).where(F.col("place") <= SAMPLE_WINDOWS).drop("place")
    row = kept.repartition(1).sortWithinPartitions("kind", "features", "tags").mapInArrow(train, "emission binary, moves binary").first()
    return row and (np.frombuffer(row["emission"]).reshape(-1, 3), np.frombuffer(row["moves"]).reshape(3, 3))


def _model_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, tags: np.ndarray, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Spans of tagged words, without quotes and stops around them, that touch no known span."""
    at = np.flatnonzero(tags != OUTSIDE)
    for run in np.split(at, np.flatnonzero((np.diff(at) > 1) | (tags[at[1:]] == BEGIN)) + 1) if len(at) else []:
        word = data[starts[run[0]] : ends[run[-1]]].tobytes()
        start = int(starts[run[0]]) + len(word) - len(word.lstrip(_TRIMMED))
        end = start + len(word.strip(_TRIMMED))
        if end - start >= LEAST_BYTES and all(end <= a or start >= b for a, b, _ in known):
            yield start, end, KINDS.index("model")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", spans_col: str = "secrets") -> DataFrame:
    """``docs`` with an array of (kind, start, end) per row, by start and then kind.

    Places count code points, ends are exclusive.  Null, empty and blank texts
    have an empty array.  If no row has both an id and words, there is nothing to learn
    from, and only the patterns' spans are returned.  Other columns stay; a column of the
    name ``spans_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_learned(docs, id_col, text_col))
    kept = [c for c in docs.columns if c != spans_col]
    place, item = kept.index(text_col), pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list[dict]] = []
            for _, _, data, offsets in slices(batch.column(place)):
                starts, ends = word_spans(data, offsets)
                scores = word_features(data, offsets, starts, ends) @ shared.value[0] if shared.value and len(starts) else None
                bounds = np.searchsorted(starts, offsets)
                for a, b, first, last in zip(bounds[:-1], bounds[1:], offsets[:-1], offsets[1:]):
                    text = data[first:last]
                    found = pattern_spans(text.tobytes())
                    if scores is not None and b > a:
                        tags = viterbi(scores[a:b], shared.value[1])
                        found = sorted([*found, *_model_spans(text, starts[a:b] - first, ends[a:b] - first, tags, found)])
                    points = np.cumsum((text & 0xC0) != 0x80) if found else None
                    rows.append([{"kind": KINDS[kind], "start": int(points[s]) - 1, "end": int(points[e - 1])} for s, e, kind in found])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.list_(item))], [*kept, spans_col])

    source = docs.select(*kept)
    return source.mapInArrow(scan, source.withColumn(spans_col, F.lit(None).cast("array<struct<kind:string,start:bigint,end:bigint>>")).schema)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def without_secrets(text: Column, spans: Column, instead: str = "[secret]") -> Column:
    """``text`` with every span replaced; overlapping spans are replaced once."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def cut(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when((s["start"] < done["at"]) & (done["at"] > 0), done["out"]).otherwise(F.concat(done["out"], gap, F.lit(instead))).alias("out"))

    done = F.aggregate(spans, start, cut)
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
