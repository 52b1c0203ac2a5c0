"""Remove passages that occur earlier in the corpus, by Rabin-Karp window hashes.

Every run of ``window`` words has a polynomial hash, computed for all windows
of a block of texts at once. Windows are dealt over tasks by their hash; where
a hash occurs more than once, all places but the first are repeats. The repeated
windows of a document merge into maximal spans, and their words go.

Two windows count as equal when 60 or more bits of their hashes agree. Hashes
travel packed by bucket, about ten bytes for a window. Repeats within one block
of texts are found before the shuffle, so a passage that very many documents
share has one row for each block where its places come together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.llm.packing import WordHashes, from_low_bytes, low_bytes, packed, spread, unpacked
from casetrail.llm.words import map_batches, utf8

#: Base of the polynomial and its inverse, modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Words of the texts whose windows are hashed together.
BLOCK_WORDS = 1 << 19
#: Windows that one bucket should hold on average.
BUCKET_WINDOWS = 1 << 20
NO_ID = (1 << 63) - 1

PLACES = "bucket int, hashes binary, ids binary, counts binary, starts binary"


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Hash of each run of ``window`` numbers in ``words`` (uint64), independent of where it stands."""
    if len(words) < window:
        return np.zeros(0, dtype=np.uint64)
    factors = np.full((2, len(words)), [[BASE], [INVERSE]], dtype=np.uint64)
    factors[:, 0] = 1
    powers, inverses = np.cumprod(factors, axis=1, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * inverses, dtype=np.uint64)])
    return spread((sums[window:] - sums[:-window]) * powers[: len(words) - window + 1])


def _places(bucket: int, hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> dict[str, object]:
    """One row for windows in order of document; each document is named once."""
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    counts = np.diff(first, append=len(ids)).astype(np.int32)
    values = (bucket, low_bytes(hashes, 7), packed(ids[first]), packed(counts), packed(starts.astype(np.int32)))
    return dict(zip(("bucket", "hashes", "ids", "counts", "starts"), ([v] for v in values), strict=True))


def _block_places(texts: list[tuple[int, np.ndarray]], window: int, bits: int) -> Iterator[dict[str, object]]:
    """Windows of a block of texts by bucket: the first place of each hash, and apart from these the repeats."""
    texts.sort(key=lambda text: text[0])
    words = np.concatenate([w for _, w in texts])
    lengths = np.array([len(w) for _, w in texts])
    ends = np.cumsum(lengths)
    hashes = window_hashes(words, window)
    owner = np.repeat(np.arange(len(texts)), lengths)[: len(hashes)]
    at = np.arange(len(hashes))
    whole = at + window <= ends[owner]
    hashes, owner, at = hashes[whole], owner[whole], at[whole]
    starts, ids = at - (ends - lengths)[owner], np.array([i for i, _ in texts])[owner]
    is_first = np.zeros(len(hashes), dtype=bool)
    is_first[np.unique(hashes, return_index=True)[1]] = True
    buckets = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(buckets[is_first], kind="stable")
    sorted_buckets = buckets[is_first][order]
    columns = [x[is_first][order] for x in (hashes, ids, starts)]
    cuts = np.flatnonzero(np.diff(sorted_buckets, prepend=-1)).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(order)], strict=True):
        yield _places(int(sorted_buckets[a]), *(x[a:b] for x in columns))
    if not is_first.all():
        # These need no comparison, so any bucket will do. Blocks that share an opening must not choose the same one.
        chosen = spread(np.array([ids[0], starts[0], len(ids)]).astype(np.uint64)).sum(dtype=np.uint64)
        row = _places(int(spread(chosen[None])[0] >> np.uint64(64 - bits)), hashes[~is_first], ids[~is_first], starts[~is_first])
        yield row | {"hashes": [None]}


def _repeats(places: pa.Table, bits: int) -> pa.Table:
    """The windows of one bucket that are not the first of their hash, packed by group of documents."""
    hashes, ids, starts, known = [], [], [], []
    for row in places.to_pylist():
        row_ids = np.repeat(unpacked(row["ids"], np.int64), unpacked(row["counts"], np.int32))
        row_starts = unpacked(row["starts"], np.int32)
        if row["hashes"] is None:
            known.append((row_ids, row_starts))
        else:
            hashes.append(row["hashes"])
            ids.append(row_ids)
            starts.append(row_starts)
    if hashes:
        keys, all_ids, all_starts = from_low_bytes(hashes, 7), np.concatenate(ids), np.concatenate(starts)
        order = np.lexsort((all_starts, all_ids, keys))
        later = order[1:][keys[order[1:]] == keys[order[:-1]]]
        known.append((all_ids[later], all_starts[later]))
    ids, starts = (np.concatenate([k[n] for k in known]) for n in (0, 1))
    groups = (spread(ids.view(np.uint64) * np.uint64(BASE)) >> np.uint64(64 - bits)).astype(np.int32)
    order = np.lexsort((starts, ids, groups))
    groups, ids, starts = groups[order], ids[order], starts[order].astype(np.int32)
    cuts = np.flatnonzero(np.diff(groups, prepend=-1)).tolist()
    parts = list(zip(cuts, [*cuts[1:], len(ids)], strict=False))
    return pa.table(
        {
            "documents": pa.array(groups[cuts], pa.int32()),
            "ids": pa.array([packed(ids[a:b]) for a, b in parts], pa.binary()),
            "starts": pa.array([packed(starts[a:b]) for a, b in parts], pa.binary()),
        }
    )


def _by_document(repeats: pa.Table) -> pa.Table:
    """(id, starts) of each document of one group, from the packed rows of all buckets."""
    ids = np.concatenate([unpacked(x.as_py(), np.int64) for x in repeats["ids"]])
    starts = np.concatenate([unpacked(x.as_py(), np.int32) for x in repeats["starts"]])
    order = np.argsort(ids, kind="stable")
    ids, starts = ids[order], starts[order]
    cuts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    parts = [starts[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(ids)], strict=True)]
    return pa.table({"id": pa.array(ids[cuts], pa.int64()), "starts": pa.array(parts, pa.binary())})


def covered_spans(starts: np.ndarray, window: int, n_words: int) -> np.ndarray:
    """Maximal spans [from, to) of the words that windows at ``starts`` cover, as rows."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    covered = np.concatenate([[0], np.cumsum(change)]) > 0
    return np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)


def drop_repeated_spans(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20
) -> DataFrame:
    """(id, n_words, n_removed, spans, kept_text) of every row of ``docs``.

    A word goes when a window of ``window`` words that covers it also starts
    earlier: in a document with a smaller id, or further up in the same one.
    Windows are judged on the input, not on what is left. ``spans`` lists the
    removed spans as word positions from, to, from, to, ...; ``kept_text`` joins
    the other words by single spaces. Ids should be unique: rows that share an
    id, or have none, count as one document placed last among equals, and each
    loses the words that any of them repeats. Null texts have no words. Other
    columns are not read, and an empty table gives no rows.
    """
    rows = docs.select(
        F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID)).alias("id"),
        F.col(text_column).cast("string").alias("text"),
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, math.ceil(math.log2(1 + size / 6 / BUCKET_WINDOWS)))

    def hashed(batches: Iterator[pa.RecordBatch]):
        known, block, held = WordHashes(), [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                words = text.split()
                if len(words) >= window:
                    block.append((key, known.of(words)))
                    held += len(words)
                if held >= BLOCK_WORDS:
                    yield from _block_places(block, window, bits)
                    block, held = [], 0
        if block:
            yield from _block_places(block, window, bits)

    repeats = map_batches(rows, PLACES, hashed).groupBy("bucket").applyInArrow(
        lambda places: _repeats(places, bits), "documents int, ids binary, starts binary"
    )
    by_document = repeats.groupBy("documents").applyInArrow(_by_document, "id bigint, starts binary")

    def cut(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            found = {name: [] for name in ("n_words", "n_removed", "spans", "kept_text")}
            for text, starts in zip(utf8(batch.column(1)), batch.column(2), strict=True):
                words = text.split()
                at = np.frombuffer(starts.as_py() or b"", np.int32).astype(np.int64)
                spans = covered_spans(at[at + window <= len(words)], window, len(words))
                kept, end = [], 0
                for a, b in spans.tolist():
                    kept += words[end:a]
                    end = b
                kept += words[end:]
                found["n_words"].append(len(words))
                found["n_removed"].append(len(words) - len(kept))
                found["spans"].append(spans.ravel())
                found["kept_text"].append(b" ".join(kept).decode())
            yield {"id": batch.column(0)} | found

    schema = "id bigint, n_words bigint, n_removed bigint, spans array<int>, kept_text string"
    cut_rows = map_batches(rows.join(by_document, "id", "left").select("id", "text", "starts"), schema, cut)
    return cut_rows.withColumn("id", F.nullif("id", F.lit(NO_ID))).withColumnRenamed("id", id_column)
