"""Language of whole texts by multinomial logistic regression on character n-grams.

Texts are bags of hashed 1- to 3-grams of lower-cased characters, weighted by
damped counts and by inverse document frequencies over all texts to learn from.
The regression is learned online, one pass in random order, with the
follow-the-regularised-leader rule and an elastic net, which leaves most weights
at zero; the last fifth of the sample sets the temperature of the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from richlens.llm.id_sets import drawn

FEATURES = 1 << 15
SAMPLE_PER_LANGUAGE = 2000
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
CHUNK_CHARS = 1 << 20
UNDETERMINED = "und"


def gram_counts(text: str) -> np.ndarray:
    """Counts of the hashed 1- to 3-grams of a whole text."""
    counts, text = np.zeros(FEATURES, np.int64), text.lower()
    for at in range(0, len(text), CHUNK_CHARS):
        grams = letters = np.frombuffer(text[max(0, at - 2) : at + CHUNK_CHARS].encode("utf-32-le", "replace"), np.uint32) + np.uint32(1)
        seen = 2 if at else 0
        for size in range(1, 4):
            new = grams[max(0, seen - size + 1) :]
            spread = new * np.uint32(0x9E3779B1)
            counts += np.bincount((spread ^ spread >> np.uint32(15)) * np.uint32(0x85EBCA77) >> np.uint32(17), minlength=FEATURES)
            grams = grams[:-1] * np.uint32(0x01000193) + letters[size:]
    return counts


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """How many texts there are, and how many hold each feature; each task adds up its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total[:-1] += gram_counts(text) > 0
                total[-1] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(total[held])], ["feature", "n"])

    total = np.zeros(FEATURES + 1)
    for feature, n in texts.mapInArrow(count, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n")).collect():
        total[feature] = n
    return int(total[-1]), total[:-1]


class Regression:
    """Weights per feature and language, learned example by example."""

    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages, self.idf, self.temperature = languages, idf, 1.0
        self.z, self.n = np.zeros((FEATURES + 1, len(languages))), np.zeros((FEATURES + 1, len(languages)))

    def features(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(counts)
        values = np.log1p(counts[at]) * self.idf[at]
        return np.append(at, FEATURES), np.append(values / max(np.sqrt(values @ values), 1e-9), 0.2)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)

    def learn(self, counts: np.ndarray, language: str) -> None:
        at, values = self.features(counts)
        weights = self.weights(at)
        slope = softmax(values @ weights)
        slope[self.languages.index(language)] -= 1
        step = values[:, None] * slope
        grown = self.n[at] + step**2
        self.z[at] += step - (np.sqrt(grown) - np.sqrt(self.n[at])) / ALPHA * weights
        self.n[at] = grown


def softmax(scores: np.ndarray) -> np.ndarray:
    spread = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return spread / spread.sum(axis=-1, keepdims=True)


def best_temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The temperature under which the true classes are likeliest."""
    steps = np.geomspace(0.05, 20, 60)
    return float(min(steps, key=lambda t: -np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean())) if len(truth) else 1.0


def _fit(sample: DataFrame, languages: list[str], idf: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and temperature from (draw, text, lang) rows, learned by one task in order of ``draw``."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, scores, truth = Regression(languages, idf), [], []
        for batch in batches:
            for late, text, lang in zip(*(batch.column(k).to_pylist() for k in range(3))):
                counts = gram_counts(text)
                if late:
                    at, values = model.features(counts)
                    scores.append(values @ model.weights(at))
                    truth.append(languages.index(lang))
                else:
                    model.learn(counts, lang)
        heat = best_temperature(np.array(scores), np.array(truth, int))
        yield pa.RecordBatch.from_arrays([pa.array([model.weights().tobytes()]), pa.array([heat])], ["weights", "temperature"])

    late = F.percent_rank().over(Window.orderBy("draw")) > 0.8
    row = sample.withColumn("late", late).sort("draw").coalesce(1).select("late", "text", "lang") \
        .mapInArrow(learn, "weights binary, temperature double").first()
    return np.frombuffer(row["weights"]).reshape(-1, len(languages)), row["temperature"]


def has_letters(text: Column) -> Column:
    """Whether a text has any letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             pred_col: str = "lang_pred", score_col: str = "lang_score") -> DataFrame:
    """``docs`` with each row's language and its probability, from the text alone.

    Learned from the rows of ``labelled`` with a text and a language: document
    frequencies from all of them, weights from at most ``SAMPLE_PER_LANGUAGE`` of
    each language, drawn by a hash of the id.  A text that is null or has no
    letter gets ``und`` and score 0, and so do all texts if there is nothing to
    learn from.  Other columns stay; columns of the new names are replaced.
    """
    letters = has_letters(F.col(text_col))
    usable = labelled.where(letters & F.col(lang_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang"))
    chosen = drawn(usable, "id", SAMPLE_PER_LANGUAGE, "language", per="lang").select("id", "draw").distinct()
    languages = [r["lang"] for r in usable.select("lang").distinct().sort("lang").collect()]
    total, holding = document_frequencies(usable.select("text"))
    idf = np.log((1 + total) / (1 + holding)) + 0.1
    weights, temperature = _fit(usable.join(F.broadcast(chosen), "id"), languages, idf) if languages else (None, 1.0)
    shared = docs.sparkSession.sparkContext.broadcast((languages, idf, weights, temperature))
    kept = [c for c in docs.columns if c not in (pred_col, score_col)]
    text_at = kept.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, idf, weights, temperature = shared.value
        model = Regression(languages, idf)
        for batch in batches:
            *columns, sound = batch.columns
            names, scores = [], []
            for text, readable in zip(columns[text_at].to_pylist(), sound.to_pylist()):
                if readable and languages:
                    at, values = model.features(gram_counts(text))
                    chances = softmax(values @ weights[at] / temperature)
                    names.append(languages[int(chances.argmax())])
                    scores.append(float(chances.max()))
                else:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*kept, pred_col, score_col])

    source = docs.select(*kept)
    schema = source.withColumn(pred_col, F.lit(None).cast("string")).withColumn(score_col, F.lit(None).cast("double")).schema
    return docs.select(*kept, letters).mapInArrow(predict, schema)
