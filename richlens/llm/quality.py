"""Quality of whole texts by a small network on random-indexing word vectors.

Every word owns a fixed sparse pattern of plus and minus signs; a word's vector
sums the patterns of its neighbours over the whole corpus, so words used alike
get alike vectors.  Words and runs of punctuation are hashed to a fixed number
of slots.  A text is the mean and the spread of its word vectors; a network of
two layers turns that into a probability, calibrated by a temperature on rows
that it did not learn from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from richlens.llm.id_sets import drawn
from richlens.llm.words import byte_flags, mixed, slices, span_hashes, word_spans

SLOTS = 1 << 14
WIDTH = 32
SIGNS = 2
SLOTS_PER_PART = 1 << 10
SAMPLE_LABELS = 20_000
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 24, 40, 64, 3e-3, 1e-4
_PUNCTUATION = byte_flags(bytes(b for b in range(33, 127) if not chr(b).isalnum()))
_SPACES = byte_flags(b" \t\n\v\f\r")


def word_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all words and punctuation runs in order, and where each text's begin and end."""
    spans = [word_spans(data, offsets, s) for s in (_SPACES | _PUNCTUATION, ~_PUNCTUATION)]
    slots = np.concatenate([span_hashes(data, *s) >> np.uint64(50) for s in spans]).astype(np.int64)
    starts = np.concatenate([s for s, _ in spans])
    order = np.argsort(starts, kind="stable")
    return slots[order], np.searchsorted(starts[order], offsets)


def _patterns() -> tuple[np.ndarray, np.ndarray]:
    """Per slot the places of its signs and the signs, from a hash of the slot."""
    draw = mixed(np.arange(1, SLOTS * SIGNS + 1, dtype=np.uint64)).reshape(SLOTS, SIGNS)
    return (draw % np.uint64(WIDTH)).astype(np.int64), np.where(draw >> np.uint64(63), 1.0, -1.0)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """A unit vector per slot, from the neighbours of all its words in all ``texts``.

    Each task adds up its own texts; the sums meet in parts of the slots.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (places, signs), total = _patterns(), np.zeros(SLOTS * WIDTH)
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                slots, bounds = word_slots(data, offsets)
                inner = np.ones(max(len(slots) - 1, 0), bool)
                inner[bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(slots))] - 1] = False
                left, right = slots[:-1][inner], slots[1:][inner]
                for own, other in ((left, right), (right, left)):
                    for k in range(SIGNS):
                        total += np.bincount(own * WIDTH + places[other, k], signs[other, k], SLOTS * WIDTH)
        parts = total.reshape(-1, SLOTS_PER_PART * WIDTH).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])], ["part", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, part_sums in zip(*(c.to_pylist() for c in batch.columns)):
                total[part] = total.get(part, 0) + np.frombuffer(part_sums, np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["part", "sums"])

    kind = "part int, sums binary"
    vectors = np.zeros((SLOTS // SLOTS_PER_PART, SLOTS_PER_PART * WIDTH))
    for row in texts.mapInArrow(sums, kind).repartition("part").mapInArrow(added, kind).collect():
        vectors[row["part"]] = np.frombuffer(row["sums"])
    vectors = vectors.reshape(SLOTS, WIDTH)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Per text the mean and the spread of its word vectors, and its damped word count."""
    for _, _, data, offsets in slices(texts):
        slots, bounds = word_slots(data, offsets)
        counts = np.diff(bounds)
        out, filled = np.zeros((len(counts), 2 * WIDTH + 1)), counts > 0
        if filled.any():
            own = vectors[slots]
            mean = np.add.reduceat(own, bounds[:-1][filled], dtype=np.float64) / counts[filled, None]
            square = np.add.reduceat(own**2, bounds[:-1][filled], dtype=np.float64) / counts[filled, None]
            out[filled] = np.hstack([mean, np.sqrt(np.maximum(square - mean**2, 0)), np.log1p(counts[filled, None])])
        yield from out


class Network:
    """Two layers: hyperbolic tangents, then one log-odds value."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        held = np.arange(len(labels)) % 5 == 0 if len(labels) >= 50 else np.zeros(len(labels), bool)
        self.shift, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        draw = np.random.default_rng(7)
        self.layers = [draw.normal(0, features.shape[1] ** -0.5, (features.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        self._learn(features[~held], labels[~held], draw)
        if held.any():
            odds, truth = self.odds(features[held]), labels[held]
            loss = lambda t: np.logaddexp(0, np.where(truth > 0, -odds, odds) / t).mean()
            self.temperature = float(min(np.geomspace(0.1, 10, 60), key=loss))

    def _hidden(self, features: np.ndarray) -> np.ndarray:
        return np.tanh((features - self.shift) / self.scale @ self.layers[0] + self.layers[1])

    def odds(self, features: np.ndarray) -> np.ndarray:
        return (self._hidden(features) @ self.layers[2] + self.layers[3]) / self.temperature

    def _learn(self, features: np.ndarray, labels: np.ndarray, draw: np.random.Generator) -> None:
        first, second, step = [np.zeros_like(x) for x in self.layers], [np.zeros_like(x) for x in self.layers], 0
        for _ in range(EPOCHS):
            for own in np.array_split(draw.permutation(len(labels)), max(1, len(labels) // BATCH)):
                hidden = self._hidden(features[own])
                error = (1 / (1 + np.exp(-(hidden @ self.layers[2] + self.layers[3]))) - labels[own]) / len(own)
                back = np.outer(error, self.layers[2]) * (1 - hidden**2)
                slopes = [((features[own] - self.shift) / self.scale).T @ back, back.sum(axis=0), hidden.T @ error, np.array([error.sum()])]
                step += 1
                for layer, slope, a, b in zip(self.layers, slopes, first, second):
                    slope = slope + DECAY * layer
                    a += 0.1 * (slope - a)
                    b += 0.001 * (slope**2 - b)
                    layer -= RATE * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", threshold: float = 0.3) -> DataFrame:
    """(id, score, predicted) for every row of ``docs``: how likely its label is 1, from its text alone.

    ``labels`` (id, 0 or 1) are learned from, at most ``SAMPLE_LABELS`` of them drawn by
    a hash of the id; null labels are left out.  Null and empty texts are texts
    without words and get the score learned for these.  Without labels every score is 0.5.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    vectors = word_vectors(texts)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vectors)
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("double").alias("_label"))
    chosen = known.join(drawn(known, id_col, SAMPLE_LABELS, "quality").select(id_col), id_col)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for x in pooled(batch.column(0), shared.value)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["features", "label"])

    learned = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(F.col(text_col).cast("string"), "_label") \
        .mapInArrow(pool, "features binary, label double").sort("features", "label").collect()
    network = Network(np.stack([np.frombuffer(r["features"]) for r in learned]), np.array([r["label"] for r in learned])) if learned else None
    fitted = spark.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(list(pooled(batch.column(1), shared.value))).reshape(-1, 2 * WIDTH + 1)
            odds = fitted.value.odds(rows) if fitted.value else np.zeros(len(rows))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))), pa.float64())], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(score, f"id {kind}, score double") \
        .select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
