"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weighted counts of hashed 1- to 3-character sequences. Document
frequencies cover every labelled document; the classifier itself is fitted on the driver from
a bounded sample (``FIT_DOCS`` per language) with the follow-the-regularised-leader update and
an elastic-net penalty, then a temperature is set on sampled documents held back from the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
BITS = 15
SIZE = 1 << BITS
LONGEST = 3
SLICE = 1 << 20
FIT_DOCS = 1_000
EPOCHS = 4
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.002, 0.001


@dataclass(frozen=True)
class Model:
    """A fitted classifier. ``weights`` has a row per n-gram bucket and a column per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        return softmax((values @ self.weights[at] + self.bias) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's n-grams, ascending, and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    counts = np.zeros(SIZE, np.int64)
    for start in range(0, len(codes), SLICE):
        part = codes[start:start + SLICE + LONGEST - 1]
        grams = np.zeros(len(part), np.uint32)
        for n in range(1, LONGEST + 1):
            own = part[n - 1:]
            grams = grams[:len(own)] * np.uint32(0x01000193) + own + np.uint32(n)
            counts += np.bincount((grams[:SLICE] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS), minlength=SIZE)
    at = np.flatnonzero(counts)
    return at, counts[at]


def tf_idf(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * idf[at]
    return values / max(np.sqrt(values @ values), 1e-12)


def document_frequencies(labelled: DataFrame) -> np.ndarray:
    """In how many documents each n-gram bucket occurs; the last entry counts the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(SIZE + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found[ngram_counts(text)[0]] += 1
                found[SIZE] += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["bucket", "docs"])

    sums = labelled.select("text").mapInArrow(count, "bucket long, docs long").groupBy("bucket").agg(
        F.sum("docs").alias("docs")).toPandas()
    found = np.zeros(SIZE + 1, np.int64)
    found[sums["bucket"].to_numpy(int)] = sums["docs"]
    return found


def fitting_sample(labelled: DataFrame, per_language: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """N-gram counts of about ``per_language`` documents of each language, in a fixed random order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [ngram_counts(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([a.astype("<u4").tobytes() for a, _ in grams], pa.binary()),
                 pa.array([c.astype("<u4").tobytes() for _, c in grams], pa.binary()), batch.column(2)],
                ["lang", "buckets", "counts", "draw"])

    # Rows without an id are drawn by their text.
    own = F.coalesce(F.col("doc_id").cast("string"), F.col("text"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), own), F.lit(1 << 30)) / float(1 << 30)
    sizes = labelled.groupBy("lang").count()  # one row for each language
    rows = labelled.join(F.broadcast(sizes), "lang").where(draw * F.col("count") < per_language).select(
        "lang", "text", F.xxhash64(own).alias("draw")).mapInArrow(
        count, "lang string, buckets binary, counts binary, draw long").toPandas()
    rows = rows.sort_values(["draw", "lang", "buckets"])
    return [(lang, np.frombuffer(a, "<u4").astype(np.int64), np.frombuffer(c, "<u4"))
            for lang, a, c in zip(rows["lang"], rows["buckets"], rows["counts"])]


def fit_weights(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by per-coordinate follow-the-regularised-leader steps."""
    pull, spread = np.zeros((SIZE, classes)), np.zeros((SIZE, classes))
    bias = np.zeros(classes)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((SMOOTHING + np.sqrt(n)) / RATE + L2))

    for _ in range(EPOCHS):
        for label, at, values in rows:
            z, n = pull[at], spread[at]
            w = weights(z, n)
            error = softmax(values @ w + bias)
            error[label] -= 1
            bias -= 0.01 * error
            step = values[:, None] * error
            grown = n + step * step
            pull[at] = z + step - (np.sqrt(grown) - np.sqrt(n)) / RATE * w
            spread[at] = grown
    return weights(pull, spread), bias


def fit(labelled: DataFrame, per_language: int = FIT_DOCS) -> Model | None:
    """Fit on ``labelled(doc_id, text, lang)``; None when no row has both text and language."""
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    found = document_frequencies(labelled)
    if not found[SIZE]:
        return None
    idf = np.log((1 + found[SIZE]) / (1 + found[:SIZE])) + 1
    sample = fitting_sample(labelled, per_language)
    languages = tuple(sorted({lang for lang, _, _ in sample}))
    rows = [(languages.index(lang), at, tf_idf(at, counts, idf)) for lang, at, counts in sample]
    held = rows[::5] if len(rows) >= 50 else rows
    weights, bias = fit_weights([r for i, r in enumerate(rows) if i % 5 or held is rows], len(languages))
    scores = np.array([values @ weights[at] + bias for _, at, values in held])
    labels = np.array([label for label, _, _ in held])
    losses = {t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
              for t in np.geomspace(0.05, 5, 60)}
    return Model(languages, idf, weights, bias, float(min(losses, key=losses.get)))


def with_language(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``lang_score`` (0 to 1) added or replaced.

    Whole texts are read. Null texts and texts without a letter get ``und`` and score 0, as
    does every text when there is no model. All other columns and all rows stay.
    """
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())]
    docs = docs.drop("lang_pred", "lang_score").withColumn("text", F.col("text").cast("string"))

    def predict(text: str | None) -> tuple[str, float]:
        if model is None or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        at, counts = ngram_counts(text)
        likely = model.probabilities(at, tf_idf(at, counts, model.idf))
        return model.languages[likely.argmax()], float(likely.max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added]))
