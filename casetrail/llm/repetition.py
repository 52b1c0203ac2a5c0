"""Quality rules on repetition inside a text, from suffix arrays.

The texts of a block are laid end to end as numbers, a word having another
number in each text, so no repeat reaches into a neighbour. Prefix doubling sorts
all suffixes at once and leaves alone those that are already unlike all others.
The longest common prefixes of neighbours in that order form nested intervals;
the innermost one around a suffix is the longest run of words that starts there
and occurs again. Runs that go on to the left are parts of longer ones; the rest
are the maximal repeats, whose spans are united.

A text is dropped when repeats cover too much of it, or when one repeat alone is
longer than prose ever repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.llm.packing import WordHashes
from casetrail.llm.words import WHITE_SPACE, map_batches, utf8

#: Words of the texts that are sorted together.
BLOCK_WORDS = 1 << 18
SYMBOLS = b"#*$%&|<>"
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_repeats", "n_covered", "longest_repeat",
)


def _starts(values: np.ndarray) -> np.ndarray:
    """Whether each of the sorted ``values`` differs from the one before."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def suffix_order(tokens: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Start of every suffix of ``tokens`` in sorted order, and ranks of all starts by their first 1, 2, 4, ... tokens.

    Equal ranks mean equal tokens. A rank is the first place of its suffixes in
    the order; one more rank, -1, stands for the end.
    """
    order = np.argsort(tokens, kind="stable")
    is_new = _starts(tokens[order])
    rank = np.full(len(tokens) + 1, -1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(is_new, np.arange(len(order)), 0))
    levels, length = [rank], 1
    places = np.flatnonzero(~(is_new & np.append(is_new[1:], True)))
    while len(places):
        starts = order[places]
        key = rank[starts] * (len(tokens) + 1) + rank[np.minimum(starts + length, len(tokens))] + 1
        by_key = np.argsort(key, kind="stable")
        starts, is_new = starts[by_key], _starts(key[by_key])
        order[places] = starts
        rank = rank.copy()
        rank[starts] = places[np.maximum.accumulate(np.where(is_new, np.arange(len(places)), 0))]
        levels.append(rank)
        places = places[~(is_new & np.append(is_new[1:], True))]
        length *= 2
    return order, levels


def longest_repeats(tokens: np.ndarray) -> np.ndarray:
    """For each place in ``tokens``, how long the longest run is that starts there and also starts elsewhere."""
    order, levels = suffix_order(tokens)
    places = 1 + np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    one, other = order[places - 1], order[places]
    common = np.zeros(len(places), dtype=np.int64)
    for k, rank in reversed(list(enumerate(levels))):
        common += (rank[one + common] == rank[other + common]).astype(np.int64) << k
    found = np.zeros(len(tokens), dtype=np.int64)
    np.maximum.at(found, one, common)
    np.maximum.at(found, other, common)
    return found


def _covered(starts: np.ndarray, lengths: np.ndarray, n_words: int) -> np.ndarray:
    """Whether each word lies in one of the spans."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def repetition(texts: list[np.ndarray], window: int, min_repeat: int) -> dict[str, np.ndarray]:
    """Measures of repetition for each text, given as hashes of its words.

    ``n_repeat_words`` counts the words in maximal repeats of ``window`` words
    or more, ``n_covered`` those in maximal repeats of ``min_repeat`` or more;
    ``n_repeats`` is the number of places of the latter.
    """
    n_words = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    words = np.concatenate([*texts, np.zeros(0, np.uint64)])
    # A hash of word and text: the order of the suffixes only has to be the same for all.
    tokens = (words ^ (owner * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    owner = owner.astype(np.int64)
    longest = longest_repeats(tokens) if len(tokens) else np.zeros(0, np.int64)
    is_maximal = np.append(-1, longest[:-1])[: len(longest)] != longest + 1

    def by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner[values], minlength=len(texts))

    found = {}
    for name, least in (("n_repeat_words", window), ("n_covered", min_repeat)):
        starts = np.flatnonzero(is_maximal & (longest >= least))
        found[name] = by_text(_covered(starts, longest[starts], len(longest)))
    found["n_repeats"] = by_text(starts)
    found["longest_repeat"] = np.zeros(len(texts), np.int64)
    np.maximum.at(found["longest_repeat"], owner, longest)
    return found


def line_and_symbol_counts(text: bytes) -> tuple[int, int, int]:
    """Code points in words, symbols, and lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(text.translate(None, WHITE_SPACE).decode()), symbols, len(lines) - len(set(lines))


def repetition_rules(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 5,
    min_repeat: int = 8,
    max_covered: float = 0.15,
    max_repeat: int = 50,
) -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_repeats, n_covered, longest_repeat, repetitive).

    ``repetitive`` is true when repeats of ``min_repeat`` words or more cover
    over ``max_covered`` of the text's words, or when a repeat has over
    ``max_repeat`` words. All places of a repeat count, the first included. Null
    and wordless texts have no repeats and pass. Each row is judged by itself, so
    repeated rows and ids change nothing. Other columns are not read, and an
    empty table gives no rows.
    """

    def measured(ids: list[int], texts: list[np.ndarray], counts: list[tuple]) -> dict[str, object]:
        columns = {"id": ids, "n_words": [len(t) for t in texts]}
        columns |= dict(zip(("word_chars", "n_symbols", "n_dup_lines"), zip(*counts, strict=True), strict=True))
        return columns | repetition(texts, window, min_repeat)

    def work(batches: Iterator[pa.RecordBatch]):
        known, ids, texts, counts, held = WordHashes(), [], [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                ids.append(key)
                texts.append(known.of(text.split()))
                counts.append(line_and_symbol_counts(text))
                held += len(texts[-1])
                if held >= BLOCK_WORDS:
                    yield measured(ids, texts, counts)
                    ids, texts, counts, held = [], [], [], 0
        if ids:
            yield measured(ids, texts, counts)

    rows = docs.select(F.col(id_column).cast("bigint"), F.col(text_column).cast("string"))
    found = map_batches(rows, ", ".join(f"{name} bigint" for name in ("id", *MEASURES)), work)
    is_repetitive = (F.col("n_covered") > max_covered * F.col("n_words")) | (F.col("longest_repeat") > max_repeat)
    return found.withColumnRenamed("id", id_column).withColumn("repetitive", is_repetitive)
