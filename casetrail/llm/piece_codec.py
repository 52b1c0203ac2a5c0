"""Encode a corpus into SentencePiece ids with seeded merge dropout, and decode it.

Merge dropout skips some merges, so a model trained on the ids sees several
segmentations of the same words. Every place of every text draws its own skips,
however often its word occurs. The draws follow from a seed, the text and the
row's key columns, so reruns give equal ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail.llm.part_merging import GOLDEN, NOTHING, PartMerger, merge_gaps, mixed
from casetrail.llm.pieces import REMEMBERED, PieceModel, load_pieces

#: Characters of text that are cut into parts at a time.
GROUP_CHARS = 2 << 20


class PieceEncoder:
    """Encoder that skips each merge with probability ``dropout``.

    What a part becomes without skips is remembered, with the number of merges
    that this takes. Only occurrences that skip one of these are merged anew.
    """

    def __init__(self, model: PieceModel, dropout: float):
        self.model, self.dropout = model, dropout
        self.merger = PartMerger(model)
        self.known: dict[str, int] = {}
        self.outcomes = NOTHING

    def _rows(self, parts: list[str]) -> np.ndarray:
        """The row of each part in ``outcomes``."""
        if len(self.known) > REMEMBERED:
            self.known, self.outcomes = {}, NOTHING
        new = list(set(parts).difference(self.known))
        self.outcomes = self.outcomes.joined(self.merger.merge(new))
        self.known.update(zip(new, count(len(self.known))))
        return np.fromiter(map(self.known.__getitem__, parts), dtype=np.int64, count=len(parts))

    def encode(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """Ids of each text; the word-start sign itself is written as bytes, so that decoding gives it back."""
        cut = [self.model.parts(text) for text in texts]
        parts, sizes = list(chain.from_iterable(cut)), np.array([len(c) for c in cut], dtype=np.int64)
        ends = np.cumsum(sizes)
        rows = self._rows(parts)
        places = np.arange(len(parts)) - np.repeat(ends - sizes, sizes)
        part_keys = mixed(np.repeat(keys, sizes) + places.astype(np.uint64) * GOLDEN)
        skipping = np.flatnonzero(merge_gaps(part_keys, 0, self.dropout) < self.outcomes.merges[rows])
        anew = self.merger.merge([parts[k] for k in skipping], part_keys[skipping], self.dropout)
        rows[skipping] = len(self.known) + np.arange(len(skipping))
        found = self.outcomes.joined(anew)
        id_ends = np.concatenate([[0], np.cumsum(found.lengths[rows])])[ends]
        return np.split(found.take(rows), id_ends[:-1])


@lru_cache(maxsize=2)
def _encoder(data: bytes, dropout: float) -> PieceEncoder:
    return PieceEncoder(load_pieces(data), dropout)


def _row_keys(text_column: str, key_columns: Iterable[str], seed: int) -> Column:
    """What the draws of a row follow from."""
    return F.xxhash64(F.lit(seed), F.col(text_column).cast("string"), *key_columns)


def _encoded(texts: pa.Array, keys: pa.Array, encoder: PieceEncoder) -> Iterator[tuple[str, np.ndarray]]:
    """Each text of a batch with its ids; null is an empty text."""
    group, first, held = [], 0, 0
    numbers = keys.to_numpy().view(np.uint64)
    for at, text in enumerate(texts, 1):
        group.append(text.as_py() or "")
        held += len(group[-1])
        if held >= GROUP_CHARS or at == len(texts):
            yield from zip(group, encoder.encode(group, numbers[first:at]), strict=True)
            group, first, held = [], at, 0


def _id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([NOTHING.ids, *ids]))


def encode_pieces(
    docs: DataFrame,
    model: bytes,
    text_column: str = "text",
    dropout: float = 0.1,
    seed: int = 17,
    key_columns: Iterable[str] = (),
) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text, in place of a column of that name.

    ``model`` is the content of a SentencePiece ``.model`` file of merge type.
    A null text counts as empty and gives no ids. Rows of equal text draw their
    skips apart if they differ in ``key_columns``. Other columns pass unread.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return _id_lists([ids for _, ids in _encoded(texts, keys, _encoder(model, dropout))])

    return docs.withColumn("token_ids", encode(F.col(text_column).cast("string"), _row_keys(text_column, key_columns, seed)))


def encode_checked(
    docs: DataFrame,
    model: bytes,
    text_column: str = "text",
    dropout: float = 0.1,
    seed: int = 17,
    key_columns: Iterable[str] = (),
) -> DataFrame:
    """``docs`` as from :func:`encode_pieces`, with ``lossless``: whether the ids decode to the text.

    Each text is decoded where it is encoded, so no second Python worker runs
    and the decoded texts never leave the task. Both columns take the place of
    others of the same name.
    """

    @F.arrow_udf("struct<token_ids: array<int>, lossless: boolean>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        encoder, id_lists, lossless = _encoder(model, dropout), [], []
        for text, ids in _encoded(texts, keys, encoder):
            id_lists.append(ids)
            lossless.append(encoder.model.decode(ids.tolist()) == text)
        return pa.StructArray.from_arrays([_id_lists(id_lists), pa.array(lossless, pa.bool_())], names=["token_ids", "lossless"])

    encoded = docs.withColumn("token_ids", encode(F.col(text_column).cast("string"), _row_keys(text_column, key_columns, seed)))
    return encoded.withColumns({"token_ids": F.col("token_ids")["token_ids"], "lossless": F.col("token_ids")["lossless"]})


def decode_pieces(tokens: DataFrame, model: bytes, ids_column: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``, the text that each row's ids stand for, in place of a column of that name; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        pieces = load_pieces(model)
        ends, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
        return pa.array([pieces.decode(values[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)])

    return tokens.withColumn("decoded", decode(F.coalesce(F.col(ids_column), F.array().cast("array<int>"))))
