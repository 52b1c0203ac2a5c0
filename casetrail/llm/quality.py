"""Text quality from compression: which of two dictionaries fits a text better.

One zstandard dictionary is trained on texts labelled good, one on texts
labelled bad. A text is compressed with both, in blocks so that the dictionary
matters throughout. The difference of the two sizes, over the text's own size,
is turned into a probability by isotonic regression: the rising curve that fits
labelled texts which neither dictionary has seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1024
DICTIONARY_BYTES = 32 << 10
#: Every text is measured as if it had so many bytes more of usual good text, since a few words tell little.
USUAL_BYTES = 50


def _blocks(text: bytes) -> list[bytes]:
    return [text[k : k + BLOCK_BYTES] for k in range(0, len(text), BLOCK_BYTES)]


class _Ruler:
    """Sizes of texts under a good and a bad dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for data in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=3)
            self.compressors.append(
                zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=False, write_dict_id=False)
            )

    def difference(self, text: bytes) -> int:
        """Size of the text by the bad dictionary less its size by the good one."""
        good, bad = (sum(len(c.compress(block)) for block in _blocks(text)) for c in self.compressors)
        return bad - good


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries, the usual difference per byte of good text, and a rising curve to probabilities."""

    good: bytes
    bad: bytes
    usual: float
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, difference: int, size: int) -> float:
        """Probability that a text of ``size`` bytes is good."""
        share = (difference + USUAL_BYTES * self.usual) / (size + USUAL_BYTES)
        return float(np.interp(share, *self.curve))


def rising_curve(x: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve nearest to the 0 and 1 of ``label`` over ``x``.

    Neighbouring groups are pooled until their means rise. One imagined text of
    each label per group keeps the probabilities off 0 and 1. Without any texts
    the curve is 0.5 throughout.
    """
    if not len(x):
        return np.array([0.0]), np.array([0.5])
    groups: list[tuple[float, float, int]] = []
    for at, value in sorted(zip(x.tolist(), label.tolist(), strict=True)):
        group = (at, float(value), 1)
        while groups and groups[-1][1] / groups[-1][2] >= group[1] / group[2]:
            group = tuple(map(sum, zip(groups.pop(), group, strict=True)))
        groups.append(group)
    sums, good, count = np.array(groups).T
    return sums / count, np.maximum.accumulate((good + 1) / (count + 2))


def fit_quality(texts: list[bytes], labels: np.ndarray) -> QualityModel:
    """Model of labelled texts (1 good, 0 bad); even places train the dictionaries, odd ones the curve.

    Where a label has too little text to train a dictionary, the text itself
    serves as one.
    """
    dictionaries = []
    for label in (1, 0):
        samples = [b for k in range(0, len(texts), 2) if labels[k] == label for b in _blocks(texts[k])]
        try:
            dictionaries.append(zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes())
        except (zstandard.ZstdError, ValueError):
            dictionaries.append(b"".join(samples)[:DICTIONARY_BYTES])
    ruler = _Ruler(*dictionaries)
    differences = np.array([ruler.difference(text) for text in texts[1::2]])
    sizes, good = np.array([len(text) for text in texts[1::2]]), labels[1::2]
    usual = float(differences[good == 1].sum() / max(1, sizes[good == 1].sum()))
    shares = (differences + USUAL_BYTES * usual) / (sizes + USUAL_BYTES)
    return QualityModel(*dictionaries, usual, rising_curve(shares, good))


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_rows: int = 4_000,
) -> QualityModel:
    """Model from at most ``max_rows`` labelled documents, taken in the order of hashed ids.

    Labels other than 0 and 1, labelled ids without a document and null texts
    are left out. Without any labelled documents every text scores 0.5.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("label_id"), F.col(label_column).cast("int").alias("label")
    )
    sample = known.orderBy(F.xxhash64("label_id"), "label").limit(max_rows)
    text = docs.where(F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("label_id"), F.col(text_column).cast("string").alias("text")
    )
    found = text.join(F.broadcast(sample), "label_id").toArrow()
    # Bad texts are rare, so each label is dealt to the two halves in turn.
    rows = found.sort_by([("label", "ascending"), ("label_id", "ascending")]).to_pylist()
    return fit_quality([r["text"].encode() for r in rows], np.array([r["label"] for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that each whole text is good.

    A null text counts as empty, and an empty text scores as usual good text does. A column named ``score`` is replaced; others pass unread.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        ruler = _Ruler(model.good, model.bad)
        found = ((t.as_py() or "").encode() for t in texts)
        return pa.array([model.score(ruler.difference(text), len(text)) for text in found], pa.float64())

    return docs.withColumn("score", score(F.col(text_column).cast("string")))
