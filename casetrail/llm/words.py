"""Words, bytes and Arrow columns shared by the text operators.

A word is a maximal run of characters other than the six ASCII white-space
characters, ``[^\\x20\\x09-\\x0D]+``; ``bytes.split`` cuts UTF-8 text the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def lower_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text with A-Z in lower case and all else unchanged."""
    return text.translate(ASCII_LOWER).split()


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null counts as empty."""
    for start in range(0, len(column), 1_000):
        for value in column.slice(start, 1_000).cast(pa.large_binary()):
            yield value.as_py() or b""


def word_count(text: Column) -> Column:
    """Number of words of a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def map_batches(
    frame: DataFrame, schema: str, work: Callable[[Iterator[pa.RecordBatch]], Iterable[dict[str, object]]]
) -> DataFrame:
    """``work`` applied to the Arrow batches of each partition; it yields blocks of columns under ``schema``."""
    arrow = pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in StructType.fromDDL(schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow)
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(run, schema)


_ARROW = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
}
