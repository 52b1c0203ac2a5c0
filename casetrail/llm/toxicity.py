"""Toxicity as an expected severity, by cumulative-link ordinal regression.

A text's features are its words and the beginnings of its longer words, each
with its share of the text. One weight per hashed feature gives the text one
score; ordered thresholds on that score separate the severity grades. The
weights are shared by all thresholds:

    P(grade > k) = sigmoid(score - threshold_k)

The expected severity is the sum of these probabilities, from 0 (clean) to the
highest grade.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
BUCKETS = 1 << 18
#: A feature that makes up this share of a text, or more, counts in full.
FULL_SHARE = 0.02
#: Words whose features a task remembers before it starts afresh.
REMEMBERED = 50_000


class _Features(dict):
    """Hashed features of a word, as packed 32-bit numbers; filled as words are asked for."""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        names = [word, *(word[:k] + "*" for k in BEGINNINGS if len(word) > k)]
        packed = np.array([xxhash.xxh32_intdigest(n) % BUCKETS for n in names], dtype=np.int32).tobytes()
        self[word] = packed
        return packed


def text_features(text: str, known: _Features) -> tuple[np.ndarray, np.ndarray]:
    """(features, values) of a text; both are empty for a text without letters."""
    words = LETTERS.findall(text.lower())
    features, counts = np.unique(
        np.frombuffer(b"".join([known[w] for w in words]), dtype=np.int32), return_counts=True
    )
    return features, np.minimum(1.0, counts / (FULL_SHARE * max(1, len(words)))).astype(np.float32)


@dataclass(frozen=True)
class SeverityModel:
    """Weights by feature and ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, features: np.ndarray, values: np.ndarray) -> float:
        score = float(self.weights[features] @ values)
        return float((1.0 / (1.0 + np.exp(self.thresholds - score))).sum())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_severity(
    rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, steps: int = 150, rate: float = 0.5
) -> SeverityModel:
    """Model of the (features, values) of texts and their grades 0, 1, ...; every grade must occur.

    Maximum likelihood by gradient ascent with step sizes per weight (AdaGrad).
    """
    top = int(grades.max())
    if sorted(set(grades.tolist())) != list(range(top + 1)) or top == 0:
        raise ValueError("grades must be 0, 1, ... without gaps, and at least two")
    features = np.concatenate([f for f, _ in rows])
    values = np.concatenate([v for _, v in rows])
    owner = np.repeat(np.arange(len(rows)), [len(f) for f, _ in rows])
    weights, squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-4)
    above = np.array([(grades > k).mean() for k in range(top)])
    thresholds, threshold_squares = np.log((1 - above) / above), np.full(top, 1e-4)
    at = np.arange(len(rows))
    for _ in range(steps):
        score = np.bincount(owner, weights=weights[features] * values, minlength=len(rows))
        # P(grade <= k) for k = -1 .. top, so that neighbours bound each grade.
        upto = np.hstack([np.zeros((len(rows), 1)), _sigmoid(thresholds - score[:, None]), np.ones((len(rows), 1))])
        high, low = upto[at, grades + 1], upto[at, grades]
        pull = (1.0 - high - low) / len(rows)
        gradient = -np.bincount(features, weights=pull[owner] * values, minlength=BUCKETS) - 1e-6 * weights
        squares += gradient**2
        weights += rate * gradient / np.sqrt(squares)
        share = np.maximum(high - low, 1e-9) * len(rows)
        moves = np.zeros(top + 2)
        np.add.at(moves, grades + 1, high * (1 - high) / share)
        np.add.at(moves, grades, -low * (1 - low) / share)
        threshold_squares += moves[1:-1] ** 2
        thresholds = np.sort(thresholds + rate * moves[1:-1] / np.sqrt(threshold_squares))
    return SeverityModel(weights.astype(np.float32), thresholds)


def grades_by_density(rows: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> np.ndarray:
    """Severity grades from yes-or-no labels: 0 clean, 1 toxic, 2 toxic with much telling wording.

    Telling features occur in five toxic texts or more and nine times in ten in
    toxic ones. Toxic texts with more of them than the median toxic text have grade 2.
    """
    seen = np.zeros((2, BUCKETS))
    for (features, _), label in zip(rows, toxic, strict=True):
        seen[int(label), features] += 1
    telling = (seen[1] >= 5) & (seen[1] >= 9 * seen[0])
    density = np.array([values[telling[features]].sum() for features, values in rows])
    return np.where(toxic == 1, np.where(density > np.median(density[toxic == 1]), 2, 1), 0)


def learn_severity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_rows: int = 6_000,
) -> SeverityModel:
    """Model from yes-or-no labels of at most ``max_rows`` documents, taken in the order of hashed ids.

    Labels that are neither 0 nor 1 and labelled ids without a document are
    left out. Where the documents do not have both labels, as in an empty
    table, there is nothing to learn, and the model gives every text severity 0.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("label_id"), F.col(label_column).cast("int").alias("label")
    )
    sample = known.orderBy(F.xxhash64("label_id"), "label").limit(max_rows)

    @F.arrow_udf("struct<features:binary, measures:binary>")
    def features(texts: pa.Array) -> pa.Array:
        memory = _Features()
        found = [text_features(text.as_py() or "", memory) for text in texts]
        packed = [pa.array([x[k].tobytes() for x in found], type=pa.binary()) for k in (0, 1)]
        return pa.StructArray.from_arrays(packed, names=["features", "measures"])

    text = docs.select(F.col(id_column).alias("label_id"), F.col(text_column).cast("string").alias("text"))
    found = text.join(F.broadcast(sample), "label_id").select("label_id", "label", features("text").alias("f")).toArrow()
    found = found.sort_by([("label_id", "ascending")]).select(["label", "f"]).to_pylist()
    rows = [(np.frombuffer(r["f"]["features"], np.int32), np.frombuffer(r["f"]["measures"], np.float32)) for r in found]
    toxic = np.array([r["label"] for r in found])
    if len(set(toxic.tolist())) < 2:
        return SeverityModel(np.zeros(BUCKETS, np.float32), np.array([np.inf]))
    grades = grades_by_density(rows, toxic)
    return fit_severity(rows, grades)


def score_severity(docs: DataFrame, model: SeverityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``severity``, the expected grade of each whole text.

    Null texts and texts without letters score as a text without features. A
    column named ``severity`` is replaced; other columns pass unread.
    """

    @F.arrow_udf("double")
    def severity(texts: pa.Array) -> pa.Array:
        memory = _Features()
        return pa.array([model.severity(*text_features(text.as_py() or "", memory)) for text in texts], pa.float64())

    return docs.withColumn("severity", severity(F.col(text_column).cast("string")))
