"""Stretches of words that repeat with a period, found on a grammar of the words.

The words of a slice of texts are numbered, equal numbers only within one text,
and frequent neighbouring pairs are replaced by new symbols round by round
(Re-Pair).  Every stretch with a period then crosses the border between the two
halves of a symbol that contains it, or a border between symbols that stay.  So
each symbol's own border is searched once, at its first place; what is found
inside the symbol is carried to all its other places; and of the intervals that
result, those stay that no neighbouring word extends.  A text that repeats has
few symbols, so the search is short where there is much to find.

Names for equal runs of 2, 4, 8 ... words give the periods worth trying at a
border, and how far a period reaches, without comparing word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from richlens.llm.words import mixed, slices, span_hashes, word_spans

LEAST_WORDS = 12
# Pairs of a border and a period that are measured at a time.
TRIED_AT_ONCE = 1 << 20


def factor_names(words: np.ndarray) -> list[np.ndarray]:
    """Per level k a number for the 2^k words from each place on: equal numbers are
    equal words, and a number below 0 marks words that occur only there."""
    levels, keys, places, n = [], words, np.arange(len(words)), len(words)
    while True:
        _, names, counts = np.unique(keys, return_inverse=True, return_counts=True)
        again = counts[names] > 1
        if levels and not again.any():
            return levels
        level = -1 - np.arange(n)
        level[places[again]] = names[again]
        levels.append(level)
        size = 1 << len(levels) - 1
        places = places[again]
        places = places[places + size < n]
        places = places[level[places + size] >= 0]
        keys = level[places] << 32 | level[places + size]


def common_reach(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words before the places ``a`` and ``b`` are equal, and how many from them on (``a`` < ``b``)."""
    n, before, after = len(levels[0]), np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        level, size = levels[k], 1 << k
        x, y = a + after, b + after
        after += size * ((y < n) & (level[x] == level[np.minimum(y, n - 1)]))
        x, y = a - before - size, b - before - size
        before += size * ((x >= 0) & (level[np.maximum(x, 0)] == level[y]))
    return before, after


def grammar(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(borders, places, rules) of a Re-Pair grammar of ``words``.

    ``borders`` has a row (first word, border, word after the last) for each
    symbol at its first place, and for each border that stays between symbols,
    with the whole input around it.  ``places`` and ``rules`` tell where each
    symbol occurs.  In a round every pair that occurs again gives way only to a
    neighbouring pair that is more frequent; a pair that occurs once stays apart
    for good, so later rounds see only what repeats.
    """
    symbols, at, sizes = words.astype(np.int64), np.arange(len(words)), np.ones(len(words), np.int64)
    joined = np.arange(len(words)) < len(words) - 1
    borders, places, rules = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    free, made = int(words.max(initial=0)) + 1, 0
    staying = [np.zeros(0, np.int64)]
    while joined.any():
        gaps = np.flatnonzero(joined)
        _, pairs, counts = np.unique(symbols[gaps] << 32 | symbols[gaps + 1], return_inverse=True, return_counts=True)
        once = counts[pairs] == 1
        staying.append(at[gaps[once] + 1])
        joined[gaps[once]] = False
        gaps, pairs = gaps[~once], pairs[~once]
        if len(gaps):
            # equal neighbouring pairs (a word repeated) form one group, of which every second is replaced
            weight = (np.log2(counts).astype(np.uint64) << np.uint64(56)) + (mixed(np.arange(1, len(counts) + 1, dtype=np.uint64)) >> np.uint64(8))
            starts = np.flatnonzero(np.append(True, (np.diff(gaps) > 1) | (pairs[1:] != pairs[:-1])))
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(gaps))))
            own, touching = weight[pairs[starts]], np.append(False, np.diff(gaps)[starts[1:] - 1] == 1)
            wins = np.ones(len(starts), bool)
            wins[1:] &= ~touching[1:] | (own[1:] > own[:-1])
            wins[:-1] &= ~touching[1:] | (own[:-1] > own[1:])
            taken = wins[group] & ((np.arange(len(gaps)) - starts[group]) % 2 == 0)
            gaps = gaps[taken]
            _, first, rule = np.unique(pairs[taken], return_index=True, return_inverse=True)
            ends = at[gaps + 1] + sizes[gaps + 1]
            borders.append(np.stack([at[gaps], at[gaps + 1], ends], axis=1)[first])
            places.append(at[gaps])
            rules.append(rule + made)
            symbols[gaps] = free + made + rule
            sizes[gaps] += sizes[gaps + 1]
            joined[gaps] = joined[gaps + 1]
            made += len(first)
            keep = np.ones(len(symbols), bool)
            keep[gaps + 1] = False
            symbols, at, sizes, joined = symbols[keep], at[keep], sizes[keep], joined[keep]
        alive = joined | np.append(False, joined[:-1])
        symbols, at, sizes, joined = symbols[alive], at[alive], sizes[alive], joined[alive]
    stays = np.concatenate(staying)
    whole = np.stack([np.zeros(len(stays), np.int64), stays, np.full(len(stays), len(words))], axis=1)
    return np.concatenate([*borders, whole]), np.concatenate(places), np.concatenate(rules)


def _tried(levels: list[np.ndarray], borders: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(border, shift) to measure: a stretch with period q has 2^k equal words right before or
    behind the border and q words away, 2^k being at most half its words besides one period."""
    for k in range(1, len(levels)):
        level, size = levels[k], 1 << k
        nearest, farthest = (1, 7) if k == 1 else (2 * size, 4 * size - 1)
        known = np.flatnonzero(level >= 0)
        order = np.sort(level[known] << 32 | known)
        for side in (-size, 0):
            inside = (borders + side >= 0) & (borders + side < len(level))
            own = borders[inside]
            named = level[own + side] >= 0
            own = own[named]
            key, close = (level[own + side] << 32) + own + side, np.full((2, len(own)), nearest)
            if k > 1:  # inside a stretch of short period, the words' own, longer shifts are only multiples of it
                after = np.minimum(np.searchsorted(order, key) + 1, len(order) - 1)
                short = np.flatnonzero((order[after] > key) & (order[after] - key <= size // 2))
                before, beyond = common_reach(levels, (own + side)[short], (own + side + order[after] - key)[short])
                close[0, short] = np.maximum(nearest, (order[after] - key)[short] + beyond - size + 1)
                close[1, short] = np.maximum(nearest, before + 1)
            for low, high in ((close[0], farthest), (-farthest, -close[1])):
                a, b = np.searchsorted(order, np.maximum(key + low, level[own + side] << 32)), np.searchsorted(order, key + high, "right")
                found = np.maximum(b - a, 0)
                upto = np.cumsum(found)
                first = 0
                while first < len(own):
                    last = max(first + 1, int(np.searchsorted(upto, (upto[first - 1] if first else 0) + TRIED_AT_ONCE, "right")))
                    part, many = slice(first, last), found[first:last]
                    if many.any():
                        hits = np.repeat(a[part] - np.cumsum(many) + many, many) + np.arange(many.sum())
                        yield np.repeat(own[part], many), order[hits] - np.repeat(key[part], many)
                    first = last


def runs_of_words(words: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows (start, end, period) of all stretches that repeat with their smallest period,
    have at least ``least`` words (7 or more) and two periods, and that no neighbouring word extends."""
    found = [np.zeros((0, 3), np.int64)]
    if len(words) < least:
        return found[0]
    levels = factor_names(words)
    borders, places, rules = grammar(np.where(levels[0] >= 0, levels[0], len(words) - 1 - levels[0]))
    rule_of = np.argsort(borders[:, 1], kind="stable")
    sorted_borders = borders[rule_of]
    by_rule = np.argsort(rules, kind="stable")
    uses = np.bincount(rules, minlength=len(borders))
    first_use = np.cumsum(uses) - uses
    for border, shift in _tried(levels, sorted_borders[:, 1]):
        period = np.abs(shift)
        left = np.minimum(border, border + shift)
        before, after = common_reach(levels, left, left + period)
        long = before + after >= np.maximum(period, least - period)
        border, period, start, end = border[long], period[long], (left - before)[long], (left + period + after)[long]
        at = np.searchsorted(sorted_borders[:, 1], border)
        start, end = np.maximum(start, sorted_borders[at, 0]), np.minimum(end, sorted_borders[at, 2])
        kept = (end - start >= np.maximum(2 * period, least)) & (start < border) & (border < end)
        rows = np.unique(np.stack([rule_of[at], start - sorted_borders[at, 0], end - sorted_borders[at, 0], period], axis=1)[kept], axis=0)
        rule, many = rows[:, 0], np.maximum(uses[rows[:, 0]], 1)
        nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        repeated = np.repeat(uses[rule] > 0, many)
        place = np.zeros(len(nth), np.int64)
        place[repeated] = places[by_rule[(np.repeat(first_use[rule], many) + nth)[repeated]]]
        start, end, period = (np.repeat(rows[:, k], many) for k in (1, 2, 3))
        start, end = start + place, end + place
        open_left = (start == 0) | (words[start - 1] != words[start - 1 + period])
        open_right = (end == len(words)) | (words[np.minimum(end, len(words) - 1)] != words[end - period])
        found.append(np.stack([start, end, period], axis=1)[open_left & open_right])
    rows = np.unique(np.concatenate(found), axis=0)
    return rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))] if len(rows) else rows


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> Iterator[bytes]:
    """Each text's words without the repetitions, joined by single spaces."""
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, rows[:, 0] + rows[:, 2], 1)
    np.add.at(change, rows[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    for first, last, a, b in zip(offsets[:-1], offsets[1:], bounds[:-1], bounds[1:]):
        text, own = data[first:last].tobytes(), kept[a:b]
        if own.all():
            yield b" ".join(text.split())
        else:
            yield b" ".join(text[x:y] for x, y in zip((starts[a:b] - first)[own], (ends[a:b] - first)[own]))


def periodic_runs(docs: DataFrame, text_col: str = "text", least: int = LEAST_WORDS, runs_col: str = "runs", collapsed_col: str = "collapsed") -> DataFrame:
    """``docs`` with an array of (start, length, period) per text, by start and then period, and the text without repetitions.

    Words are what stands between ASCII white space, numbered from 0.  A run is a
    stretch of words with smallest period p, at least ``least`` (7 or more) and
    2 * p words long, that no neighbouring word extends.  The collapsed text keeps the
    first p words of every run and all words outside of runs, joined by single
    spaces.  Null, empty and blank texts have no runs and collapse to an empty
    text.  Other columns stay; columns of the two new names are replaced.
    """
    kept = [c for c in docs.columns if c not in (runs_col, collapsed_col)]
    source, place = docs.select(*kept), kept.index(text_col)
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in slices(batch.column(place)):
                starts, ends = word_spans(data, offsets)
                bounds = np.searchsorted(starts, offsets)
                text_of = np.repeat(np.arange(1, len(offsets), dtype=np.uint64), np.diff(bounds))
                rows = runs_of_words(np.unique(mixed(span_hashes(data, starts, ends) ^ mixed(text_of)), return_inverse=True)[1], least)
                cuts = np.searchsorted(rows[:, 0], bounds)
                begin = rows[:, 0] - np.repeat(bounds[:-1], np.diff(cuts))
                runs = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(begin), pa.array(rows[:, 1] - rows[:, 0]), pa.array(rows[:, 2])], fields=list(item)))
                texts = pa.array(list(_collapsed(data, starts, ends, offsets, bounds, rows)), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(first, stop - first).columns, runs, texts], [*kept, runs_col, collapsed_col])

    schema = source.withColumn(runs_col, F.lit(None).cast("array<struct<start:bigint,length:bigint,period:bigint>>")) \
        .withColumn(collapsed_col, F.lit(None).cast("string")).schema
    return source.mapInArrow(scan, schema)
