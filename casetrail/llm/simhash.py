"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

The fingerprint of a text has 64 bits. Each word shingle is hashed with XXH64
and a bit is set where more than half of the hashes set it, so texts that
share most shingles differ in few bits.

Fingerprints that differ in at most ``max_bits`` bits are found without
comparing all pairs. The 64 bits are cut into blocks; since ``max_bits``
differing bits touch at most as many blocks, a close pair agrees on all other
blocks of some choice. Every distinct fingerprint is filed under each choice
of agreeing blocks, and only fingerprints of one file are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail.llm.components import connected_components
from casetrail.llm.words import lower_words, map_batches, utf8
from casetrail.plans.storage import cut_lineage

HASH_SEED = 42
#: Hashes of one text whose bits are held at a time.
SLICE = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of one text; a text without words has fingerprint zero."""
    words = lower_words(text)
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), SLICE):
        part = hashes[start : start + SLICE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """(id, bits) of every row; a null text counts as empty."""

    def work(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield {"id": batch.column(0), "bits": [simhash(text, shingle_words) for text in utf8(batch.column(1))]}

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    return map_batches(rows, "id bigint, bits bigint", work)


def hex_digits(bits: Column) -> Column:
    """A signed 64-bit fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def _agreement_masks(blocks: int, max_bits: int) -> list[int]:
    """For each choice of blocks that must agree, the mask of their bits, as signed 64-bit numbers."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = []
    for free in combinations(range(blocks), max_bits):
        mask = sum(((1 << (edges[k + 1] - edges[k])) - 1) << edges[k] for k in range(blocks) if k not in free)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _filed(prints: DataFrame, blocks: int, max_bits: int) -> DataFrame:
    """(choice, agreed, bits): every fingerprint once under each choice of agreeing blocks."""
    masks = F.array(*[F.lit(m).cast("bigint") for m in _agreement_masks(blocks, max_bits)])
    return prints.select("bits", F.posexplode(masks).alias("choice", "mask")).select(
        "choice", F.col("bits").bitwiseAND(F.col("mask")).alias("agreed"), "bits"
    )


def _links(bits: np.ndarray, max_bits: int):
    """Pairs that join the members of one file into their groups: fewer pairs than members."""
    rest = np.sort(bits)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            close = np.bitwise_count((rest ^ at).view(np.uint64)) <= max_bits
            if close.any():
                near, rest = rest[close], rest[~close]
                reached.extend(near)
                yield from ((int(at), int(x)) for x in near)


def close_links(
    prints: DataFrame, max_bits: int = 3, blocks: int = 5, fine_blocks: int = 16, file_limit: int = 8192
) -> DataFrame:
    """(a, b): links between distinct fingerprints at ``max_bits`` or fewer differing bits.

    The links join exactly the fingerprints that all close pairs would join,
    but a file of n fingerprints gives fewer than n of them. Members of files
    above ``file_limit`` are filed again by finer blocks, where a file can hold
    no more than 2 ** (max_bits * 64 / fine_blocks) fingerprints (4,096 by
    default), so no task compares an unbounded group.
    """
    filed = _filed(prints, blocks, max_bits)
    sizes = filed.groupBy("choice", "agreed").agg(F.count("*").alias("n")).where("n > 1")
    shared = cut_lineage(filed.join(sizes, ["choice", "agreed"]))
    crowded = shared.where(F.col("n") > file_limit).select("bits").distinct()
    files = (
        shared.where(F.col("n") <= file_limit)
        .select("choice", "agreed", "bits")
        .union(_filed(crowded, fine_blocks, max_bits).withColumn("choice", -1 - F.col("choice")))
        .groupBy("choice", "agreed")
        .agg(F.collect_list("bits").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def work(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            lists = batch.column(0)
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
            found = [link for a, b in zip(ends[:-1], ends[1:], strict=True) for link in _links(values[a:b], max_bits)]
            yield {"a": [x for x, _ in found], "b": [y for _, y in found]}

    return map_batches(files, "a bigint, b bigint", work).distinct()


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
    blocks: int = 5,
) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    Two rows are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links, the row's
    own included. Rows with equal texts share a fingerprint. Null and wordless
    texts have fingerprint zero and are linked like any others. Repeated ids
    give repeated rows; a null id takes part, and is a component id only where
    no id of the component is set. Other columns of ``docs`` are not read. An
    empty table gives no rows.
    """
    found = cut_lineage(fingerprints(docs, id_column, text_column, shingle_words))
    prints = cut_lineage(found.groupBy("bits").agg(F.min("id").alias("first")))
    groups = connected_components(close_links(prints.select("bits"), max_bits, blocks))
    named = prints.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select("bits", "component_id")
    return found.join(named, "bits").select(
        F.col("id").alias(id_column), hex_digits(F.col("bits")).alias("fingerprint"), "component_id"
    )
