"""Exact duplicates by Grace hash deduplication.

Texts are compared without white space. Spark deals them over tasks by a hash;
each task puts complete contents into an open-addressing hash table (Python's
``dict``, which compares whole keys on equal hashes). When the table is full,
contents that are not in it go to spill files by another hash, and each file
is treated the same way, until all fit.

Copies inside one Arrow batch are found before the shuffle, so a text that
makes up a third of the corpus crosses the network once per batch at most.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.llm.words import WHITE_SPACE, map_batches, utf8
from casetrail.plans.storage import cut_lineage

#: Bytes of distinct content that one task's table holds before it spills.
TABLE_BYTES = 64 << 20
SPILL_FILES = 16


def _spilled(file) -> Iterator[tuple[int, bytes]]:
    file.seek(0)
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def grace_groups(rows: Iterable[tuple[int, bytes]], table_bytes: int, level: int = 0) -> Iterator[tuple[int, int]]:
    """(key, smallest key with the same content) of every (key, zstandard-packed content).

    The spill files belong to the running task and are removed when it is done
    with them; a task that starts again on another machine makes its own.
    """
    table: dict[bytes, list[int]] = {}
    held, files = 0, []
    unpack = zstandard.ZstdDecompressor().decompress
    with tempfile.TemporaryDirectory() as folder:
        for key, packed in rows:
            content = unpack(packed)
            if content in table:
                table[content].append(key)
            elif not table or (not files and held + len(content) <= table_bytes):
                table[content] = [key]
                held += len(content)
            else:
                if not files:
                    files = [open(f"{folder}/{k}", "w+b") for k in range(SPILL_FILES)]
                pickle.dump((key, packed), files[xxhash.xxh64_intdigest(content, level + 1) % SPILL_FILES])
        for keys in table.values():
            first = min(keys)
            yield from ((key, first) for key in keys)
        table.clear()
        for file in files:
            with file:
                yield from grace_groups(_spilled(file), table_bytes, level + 1)


def _local_copies(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every row with its digest, and the key of the first row of its batch with the same content.

    Only that first row carries the content, packed.
    """

    def work(batches: Iterator[pa.RecordBatch]):
        pack = zstandard.ZstdCompressor(level=1).compress
        key = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys, digests, contents = [], [], []
            seen: dict[bytes, tuple[int, str]] = {}
            for text in utf8(batch.column(2)):
                content = text.translate(None, WHITE_SPACE)
                is_new = content not in seen
                if is_new:
                    key += 1
                    seen[content] = key, hashlib.sha256(content).hexdigest()
                keys.append(seen[content][0])
                digests.append(seen[content][1])
                contents.append(pack(content) if is_new else None)
            yield {
                "id": batch.column(0),
                "n_chars": batch.column(1),
                "local_key": keys,
                "text_sha256": digests,
                "content": contents,
            }

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.char_length(text).cast("bigint"), text)
    return map_batches(
        rows, "id bigint, n_chars bigint, local_key bigint, text_sha256 string, content binary", work
    )


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) of every row of ``docs``.

    Texts are equal when they are identical after all white space is deleted.
    Of equal texts the row with the most code points stays, then the one with
    the smallest id. Null texts count as empty and are all equal. Rows that
    repeat an id and a text cannot be told apart here, so all of them count as
    kept; give such tables a column with a key of its own. Null ids come after
    all others. Other columns are not read, and an empty table gives no rows.
    """
    local = cut_lineage(_local_copies(docs, id_column, text_column))
    contents = (
        local.where("content is not null")
        .repartition("text_sha256")
        .select("local_key", "content")
    )

    def work(batches: Iterator[pa.RecordBatch]):
        rows = (
            (key.as_py(), content.as_py())
            for batch in batches
            for key, content in zip(batch.column(0), batch.column(1), strict=True)
        )
        pairs = grace_groups(rows, table_bytes)
        while block := list(islice(pairs, 10_000)):
            yield {"local_key": [x for x, _ in block], "group_key": [y for _, y in block]}

    groups = cut_lineage(map_batches(contents, "local_key bigint, group_key bigint", work))
    members = local.drop("content")
    # Batches are summed up first: a group of any size then has few rows where it comes together.
    best = F.struct("n_chars", F.col("id").isNotNull(), (-F.col("id")).alias("first"))
    batches = members.groupBy("local_key").agg(F.max(best).alias("best"), F.count("*").alias("n")).join(groups, "local_key")
    keepers = batches.groupBy("group_key").agg(F.max("best")["first"].alias("first"), F.sum("n").alias("group_size"))
    decisions = batches.join(keepers, "group_key").select("local_key", "first", "group_size")
    return members.join(decisions, "local_key").select(
        F.col("id").alias(id_column),
        (-F.col("first")).alias("keep_id"),
        "group_size",
        F.col("id").eqNullSafe(-F.col("first")).alias("kept"),
        "text_sha256",
    )

