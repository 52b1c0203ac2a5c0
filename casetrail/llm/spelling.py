"""Group spelling variants of words: a rare word belongs to a far more frequent one that is one edit away.

Words one edit apart agree before or behind the edit. So each word is filed
twice, under its first and under its second half, once for partners as long as
itself or longer by one, and once for shorter ones. Only words of one file are
compared, and only in the half that the file leaves open. A file that is too
large for one task is dealt again, by all but one or two characters.

Inside a file the open halves are a sorted list. Each word scans the words behind
it, row by row of the edit matrix, of which only the three cells around the
diagonal matter. A row stands for a prefix, so neighbours that share the prefix
share the row; and where a row has no cell below two, all words with that prefix
are skipped. The scans of all words of many files run side by side in arrays.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail.llm.words import ASCII_LOWER, map_batches, utf8
from casetrail.plans.storage import cut_lineage

#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000
#: Words of the largest file that one task compares.
FILE_WORDS = 20_000
#: Words of the files that are scanned side by side.
BLOCK_WORDS = 100_000
NO_CELL = 9


def vocabulary(docs: DataFrame, text_column: str = "text", min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): runs of Latin letters of ``min_chars`` or more that occur ``min_count`` times or more, A-Z in lower case."""
    runs = re.compile(f"[a-zÀ-ÿ]{{{min_chars},}}")

    def work(batches: Iterator[pa.RecordBatch]):
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in utf8(batch.column(0)):
                counts.update(runs.findall(text.translate(ASCII_LOWER).decode()))
                if len(counts) >= COUNTED_WORDS:
                    yield {"word": list(counts), "n": list(counts.values())}
                    counts.clear()
        yield {"word": list(counts), "n": list(counts.values())}

    counted = map_batches(docs.select(F.col(text_column).cast("string")), "word string, n bigint", work)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _filed(rows: DataFrame) -> DataFrame:
    """``rows`` (word, n, shorter, first, last) with ``file``, the parts of the word that lie outside the open window.

    ``shorter`` is the length of the shorter word of the pairs that the file is
    for, and the window runs from ``first`` to ``last`` in such a word.
    """
    extra = F.char_length("word") - F.col("shorter")
    head = F.substring(F.col("word"), F.lit(1), F.col("first"))
    tail = F.substring(F.col("word"), F.col("last") + extra + 1, F.char_length("word"))
    opened = F.substring(F.col("word"), F.col("first") + 1, F.col("last") - F.col("first") + extra)
    return rows.withColumn("file", F.concat_ws(" ", "shorter", head, tail)).withColumn("opened", opened)


def _window(first: Column, last: Column) -> Column:
    return F.struct(first.cast("int").alias("first"), last.cast("int").alias("last"))


def _files(words: DataFrame, file_words: int) -> DataFrame:
    """Words by file, for files of two words or more; each pair one edit apart shares one at least."""
    length = F.char_length("word")
    lengths = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
    half = F.ceil(F.col("shorter") / 2)
    halves = F.explode(F.array(_window(F.lit(0), half), _window(half, F.col("shorter")))).alias("window")
    filed = _filed(lengths.select("*", halves).select("word", "n", "shorter", "window.*"))
    sizes = filed.groupBy("file").agg(F.count("*").alias("size")).where("size > 1")
    shared = cut_lineage(filed.join(sizes, "file"))
    single = F.explode(F.sequence(F.col("first"), F.col("last") - 1)).alias("first")
    crowded = shared.where(F.col("size") > file_words).select("word", "n", "shorter", single)
    fine = _filed(crowded.withColumn("last", F.col("first") + 1))
    columns = ["file", "opened", "word", "n", "shorter", "first"]
    return shared.where(F.col("size") <= file_words).select(*columns).union(fine.select(*columns))


def _matrix(words: list[bytes]) -> np.ndarray:
    """The characters of ``words`` in rows, filled up with zeros, at least one."""
    width = max(map(len, words)) + 1
    return np.array(words, dtype=f"S{width}").view(np.uint8).reshape(len(words), width)


def one_edit_pairs(words: list[bytes], files: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of ``words`` exactly one edit apart in one file; ``words`` are sorted within their ``files``."""
    chars, lengths = _matrix(words), np.array([len(w) for w in words])
    n, width = chars.shape
    # Shared prefix with the word before; -1 where a file begins, and behind the last word.
    common = np.full(n + 1, -1)
    common[1:n] = np.minimum.accumulate(chars[1:] == chars[:-1], axis=1).sum(axis=1)
    common[1:n] = np.where(files[1:] == files[:-1], np.minimum(common[1:n], np.minimum(lengths[1:], lengths[:-1])), -1)
    # For each depth, the next word that doesn't share so many characters.
    behind = np.empty((width + 1, n + 1), dtype=np.int64)
    for depth in range(width + 1):
        ends = np.where(common < depth, np.arange(n + 1), n)
        behind[depth, :-1] = np.minimum.accumulate(ends[::-1])[::-1][1:]
    # Cells of the edit matrix on the diagonal and beside it, for each depth; equal prefixes to begin with.
    rows = np.tile(np.array([1, 0, 1], dtype=np.uint8), (n, width + 1, 1))
    rows[:, 0, 0] = NO_CELL
    own = np.flatnonzero(common[1:] >= 0)
    at = own + 1
    depth, found = common[at], []
    while len(own):
        is_read = depth == lengths[at]
        beside = lengths[own] - lengths[at] + 1
        hit = is_read & (rows[own, depth, np.clip(beside, 0, 2)] == 1) & (np.abs(beside - 1) <= 1)
        found.append((own[hit], at[hit]))
        more = np.flatnonzero(~is_read)
        word, here, deep = own[more], at[more], depth[more]
        left, middle, right = rows[word, deep].T
        char, row = chars[here, deep], chars[word]
        picked = np.arange(len(more))

        def cost(k: int, char=char, row=row, picked=picked, deep=deep) -> np.ndarray:
            return char != row[picked, np.clip(deep + k, 0, width - 1)]

        lower = np.minimum(middle + 1, left + cost(-1))
        same = np.minimum(np.minimum(middle + cost(0), lower + 1), right + 1)
        upper = np.minimum(right + cost(1), same + 1)
        rows[word, deep + 1] = np.stack([lower, same, upper], axis=1)
        is_over = np.minimum(np.minimum(lower, same), upper) > 1
        depth[more] += 1
        is_read[more[is_over]] = True
        next_word = at + 1
        next_word[more[is_over]] = behind[depth[more[is_over]], here[is_over]]
        at = np.where(is_read, next_word, at)
        depth = np.where(is_read, common[at], depth)
        left_over = depth >= 0
        own, at, depth = own[left_over], at[left_over], depth[left_over]
    pairs = [np.concatenate([p[k] for p in found] or [np.zeros(0, np.int64)]) for k in (0, 1)]
    return pairs[0], pairs[1]


def _nearest(block: dict[str, list]) -> dict[str, object]:
    """For each word of the files of a block: the number of words one edit away in its file, and the most frequent of them."""
    opened, words = ([w.encode("latin-1") for w in block[name]] for name in ("opened", "word"))
    n, first = np.array(block["n"]), np.array(block["first"])
    one, other = one_edit_pairs(opened, np.unique(block["file"], return_inverse=True)[1])
    # An extra character at the very front of the window could also stand at the end of the window before,
    # where the pair meets as well: it counts there.
    chars = _matrix(opened)
    longer = np.array([len(w) for w in opened])
    a, b = np.where(longer[one] > longer[other], (one, other), (other, one))
    is_front = (longer[a] > longer[b]) & (chars[a, 1:] == chars[b, :-1]).all(axis=1) & (first[a] > 0)
    # Two words of the greater length meet in the file for pairs of that length, too.
    is_long = np.array([len(w) for w in words]) > np.array(block["shorter"])
    is_own = ~is_front & ~(is_long[one] & is_long[other])
    one, other = one[is_own], other[is_own]
    own, near = np.concatenate([one, other]), np.concatenate([other, one])
    by_name = np.empty(len(words), dtype=np.int64)
    by_name[np.argsort(np.array(words), kind="stable")] = np.arange(len(words))
    order = np.lexsort((by_name[near], -n[near], own))
    own, near = own[order], near[order]
    found, begins, counts = np.unique(own, return_index=True, return_counts=True)
    return {
        "word": [block["word"][k] for k in found],
        "n_near": counts,
        "near_n": n[near[begins]],
        "near": [block["word"][k] for k in near[begins]],
    }


def near_words(words: DataFrame, file_words: int = FILE_WORDS) -> DataFrame:
    """(word, n_near, near, near_n) of the ``words`` (word, n) with others one edit away: how many, and the most frequent."""
    files = _files(words, file_words).repartition("file").sortWithinPartitions("file", "opened")
    columns = ["file", "opened", "word", "n", "shorter", "first"]

    def work(batches: Iterator[pa.RecordBatch]):
        held: dict[str, list] = {name: [] for name in columns}
        for batch in batches:
            for name in columns:
                held[name] += batch.column(name).to_pylist()
            if len(held["file"]) >= BLOCK_WORDS:
                # The last file may go on in the next batch.
                last = held["file"].index(held["file"][-1])
                yield from by_length({name: held[name][:last] for name in columns})
                held = {name: held[name][last:] for name in columns}
        yield from by_length(held)

    def by_length(block: dict[str, list]) -> Iterator[dict[str, object]]:
        """Few very long words must not widen the arrays of all others."""
        lengths = np.array(block["shorter"])
        cuts = np.flatnonzero(np.diff(lengths, prepend=-1, append=-1)).tolist()
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield _nearest({name: values[a:b] for name, values in block.items()})

    found = map_batches(files.select(*columns), "word string, n_near bigint, near_n bigint, near string", work)
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.near", (-F.col("best.rank")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the ``forms`` (word, form) lead in the end.

    Each pass doubles the steps taken. Frequencies grow tenfold or so with each
    step, so few passes do.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        further = roots.join(onward, F.col("root") == F.col("at"), "left")
        further = cut_lineage(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame,
    text_column: str = "text",
    min_chars: int = 7,
    min_count: int = 2,
    ratio: int = 10,
    file_words: int = FILE_WORDS,
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of :func:`vocabulary`.

    Of the ``n_near`` words that differ in exactly one inserted, deleted or
    replaced character, ``form`` is the most frequent, ties going to the first by
    code point, if it is ``ratio`` times as frequent as the word; else it is
    null. ``root`` is where the forms lead in the end, or the word itself.
    Null and wordless texts add nothing. Repeated rows count each. Other columns
    are not read, and an empty table gives no rows. ``min_chars`` is 2 or more
    and ``ratio`` 2 or more, so that forms can't lead in a circle.
    """
    words = cut_lineage(vocabulary(docs, text_column, min_chars, min_count))
    near = near_words(words, file_words).withColumnRenamed("word", "variant")
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = cut_lineage(
        words.join(near, F.col("word") == F.col("variant"), "left").select(
            "word",
            F.when(is_form, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form is not null")).withColumnRenamed("word", "variant")
    return found.join(roots, F.col("word") == F.col("variant"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
