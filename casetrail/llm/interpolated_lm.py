"""Score texts with a bigram language model by deleted interpolation.

The probability of a word after another mixes three maximum-likelihood
estimates: how often the pair occurs among the pairs of the first word, how
often the word occurs at all, and an equal share for every known word and one
unknown. The mixture depends on how often the first word occurs. Its weights are
learnt by expectation-maximisation on the training texts, each judged by counts
from which its own are deleted.

Texts are held in blocks of packed numbers. A block asks for the corpus counts
of its distinct words and pairs; the requests are dealt over tasks by hash, and
the sums come back in the order of the request. So no vocabulary is gathered in
one place, and a very common word has one row for each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail.llm.packing import WordHashes, packed, spread, unpacked
from casetrail.llm.words import lower_words, map_batches, utf8
from casetrail.plans.storage import cut_lineage

BLOCK_TOKENS = 1 << 21
#: Requested counts that one bucket should hold on average.
BUCKET_KEYS = 1 << 20
#: Tokens that stand for the end and, as a context only, the start of a text; no word hashes to them.
END, START = np.uint64(1), np.uint64(0)
#: So many bits of a hash travel, besides the bits that choose its bucket.
WORD_BITS, PAIR_BITS = 56, 40
#: Context frequencies are grouped by powers of two up to this one.
TOP_FREQUENCY = 24
#: Estimates are compared with the equal share in half powers of two; 0 stands for an estimate of zero.
RATIO_STEPS, RATIO_ZERO = 120, 40

BLOCK = "block bigint, ids binary, training binary, lengths binary, words binary, tokens binary"


@dataclass
class Block:
    """Texts as numbers: ``tokens`` index the distinct ``words`` (hashes, the first two START and END)."""

    ids: np.ndarray
    training: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Block:
        return cls(
            unpacked(row["ids"], np.int64),
            unpacked(row["training"], np.int8).astype(bool),
            unpacked(row["lengths"], np.int32),
            unpacked(row["words"], np.uint64),
            unpacked(row["tokens"], np.int32, rising=False).astype(np.int64),
        )

    def __post_init__(self):
        self.owner = np.repeat(np.arange(len(self.lengths)), self.lengths)
        context = np.concatenate([[0], self.tokens[:-1]])
        context[np.cumsum(self.lengths) - self.lengths] = 0
        self.context = context
        pairs, self.pair = np.unique(context * len(self.words) + self.tokens, return_inverse=True)
        self.pairs = pairs
        first, second = np.divmod(pairs, len(self.words))
        self.keys = (
            spread(self.words ^ np.uint64(0x5851F42D4C957F2D)),
            spread(self.words[first] * np.uint64(0x9E3779B97F4A7C15) + spread(self.words[second])),
        )

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each word and each pair occurs in the training texts of the block."""
        used = self.training[self.owner]
        return (
            np.bincount(self.tokens[used], minlength=len(self.words)),
            np.bincount(self.pair[used], minlength=len(self.pairs)),
        )


def _by_bucket(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending order of ``keys``, and the buckets in use with where each begins."""
    order = np.argsort(keys)
    used, begins = np.unique((keys[order] >> np.uint64(64 - bits)).astype(np.int64), return_index=True)
    return order, used, begins


def text_blocks(docs: DataFrame, id_column: str, text_column: str, is_training: Column) -> DataFrame:
    """``docs`` as blocks."""
    rows = docs.select(F.col(id_column).cast("bigint"), F.col(text_column).cast("string"), is_training)

    def block(number: int, texts: list[tuple[int, bool, np.ndarray]]) -> dict[str, list]:
        hashes = np.concatenate([[START, END], *(w for _, _, w in texts)]).astype(np.uint64)
        words, tokens = np.unique(hashes, return_inverse=True)
        columns = {
            "ids": packed(np.array([i for i, _, _ in texts], np.int64)),
            "training": packed(np.array([t for _, t, _ in texts], np.int8)),
            "lengths": packed(np.array([len(w) for _, _, w in texts], np.int32)),
            "words": packed(words),
            "tokens": packed(tokens[2:].astype(np.int32), rising=False),
        }
        return {"block": [number]} | {name: [value] for name, value in columns.items()}

    def work(batches: Iterator[pa.RecordBatch]):
        known, number = WordHashes(), TaskContext.get().partitionId() << 32
        waiting, held = [], 0
        for batch in batches:
            ids, training = (batch.column(k).to_pylist() for k in (0, 2))
            for key, in_training, text in zip(ids, training, utf8(batch.column(1)), strict=True):
                words = np.append(np.maximum(known.of(lower_words(text)), 2), END).astype(np.uint64)
                waiting.append((NO_ID if key is None else key, bool(in_training), words))
                held += len(words)
                if held >= BLOCK_TOKENS:
                    number += 1
                    yield block(number, waiting)
                    waiting, held = [], 0
        if waiting:
            yield block(number + 1, waiting)

    return map_batches(rows, BLOCK, work)


NO_ID = (1 << 63) - 1


def corpus_counts(blocks: DataFrame, bits: int) -> DataFrame:
    """(block, bucket, words, pairs, n_types): counts over all training texts, in the order of each block's requests.

    ``n_types`` is the number of distinct training words of a bucket, on one of its rows.
    """

    def requests(batches: Iterator[pa.RecordBatch]):
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = Block.of(row)
            found: dict[int, dict] = {}
            for name, keys, own, width in zip(
                ("word", "pair"), block.keys, block.counts(), (WORD_BITS, PAIR_BITS), strict=True
            ):
                order, buckets, begins = _by_bucket(keys, bits)
                for bucket, a, b in zip(buckets.tolist(), begins, [*begins[1:], len(order)], strict=True):
                    entry = found.setdefault(bucket, {"bucket": [bucket], "block": [row["block"]]})
                    within = (keys[order[a:b]] << np.uint64(bits)) >> np.uint64(64 - width)
                    entry[f"{name}_keys"] = [packed(within)]
                    entry[f"{name}_counts"] = [packed(own[order[a:b]].astype(np.int32), rising=False)]
            empty = dict.fromkeys(("word_keys", "word_counts", "pair_keys", "pair_counts"), [None])
            yield from (empty | entry for entry in found.values())

    def sums(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        replies = {name: table[name] for name in ("block", "bucket")}
        n_types = 0
        nothing = packed(np.zeros(0, np.uint64))
        for name in ("word", "pair"):
            keys = np.concatenate([unpacked(r[f"{name}_keys"] or nothing, np.uint64) for r in rows])
            own = [unpacked(r[f"{name}_counts"] or nothing, np.int32, rising=False) for r in rows]
            distinct, at = np.unique(keys, return_inverse=True)
            totals = np.bincount(at, weights=np.concatenate(own), minlength=len(distinct)).astype(np.int64)
            if name == "word":
                n_types = int((totals > 0).sum())
            parts = np.split(totals[at], np.cumsum([len(x) for x in own])[:-1])
            replies[f"{name}s"] = pa.array(
                [packed(part.astype(np.int64), rising=False) if len(part) else None for part in parts], pa.binary()
            )
        replies["n_types"] = pa.array([n_types] + [0] * (len(rows) - 1), pa.int64())
        return pa.table(replies)

    schema = "bucket int, block bigint, word_keys binary, "
    schema += "word_counts binary, pair_keys binary, pair_counts binary"
    return map_batches(blocks, schema, requests).groupBy("bucket").applyInArrow(
        sums, "block bigint, bucket int, words binary, pairs binary, n_types bigint"
    )


@dataclass(frozen=True)
class Corpus:
    """Size of the training texts in tokens, distinct tokens and texts."""

    n_tokens: int
    n_types: int
    n_texts: int


def _with_counts(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
    """Each block with the corpus counts of its words and pairs."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        block = Block.of(row)
        replies = sorted(row["replies"], key=lambda reply: reply["bucket"])
        counts = []
        for name, keys in zip(("words", "pairs"), block.keys, strict=True):
            found = np.zeros(len(keys), dtype=np.int64)
            parts = [unpacked(reply[name], np.int64, rising=False) for reply in replies if reply[name]]
            found[_by_bucket(keys, bits)[0]] = np.concatenate(parts)
            counts.append(found)
        yield block, *counts


def _frequency_group(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(count + 1.0).astype(np.int64), TOP_FREQUENCY)


def _ratio_step(ratio: np.ndarray) -> np.ndarray:
    """Half powers of two of ``ratio``, from 1; 0 for a ratio of zero."""
    with np.errstate(divide="ignore"):
        steps = np.rint(2 * np.log2(ratio)) + RATIO_ZERO
    return np.where(ratio > 0, np.clip(steps, 1, RATIO_STEPS - 1), 0).astype(np.int64)


def tuning_cells(blocks: DataFrame, corpus: Corpus, bits: int) -> np.ndarray:
    """Number of training tokens by context frequency and by both estimates over the equal share.

    Each text is judged by the counts of all other training texts. The table's size is fixed.
    """

    def work(batches: Iterator[pa.RecordBatch]):
        for block, words, pairs in _with_counts(batches, bits):
            owner, n_words = block.owner, len(block.words)

            def others(counts, at, owner=owner):
                _, place, own = np.unique(owner * len(counts) + at, return_inverse=True, return_counts=True)
                return np.maximum(0, counts[at] - own[place])

            starts = block.context == 0
            context = np.where(starts, corpus.n_texts - 1, others(words, block.context))
            share = corpus.n_types + 1.0
            pair_ratio = others(pairs, block.pair) / np.maximum(1, context) * share
            word_ratio = others(words, block.tokens) / np.maximum(1, corpus.n_tokens - block.lengths[owner]) * share
            cell = (_frequency_group(context) * RATIO_STEPS + _ratio_step(pair_ratio)) * RATIO_STEPS
            cells, counts = np.unique((cell + _ratio_step(word_ratio))[block.training[owner]], return_counts=True)
            yield {"cell": cells, "n": counts}

    found = map_batches(blocks, "cell int, n bigint", work).groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells = np.zeros((TOP_FREQUENCY + 1, RATIO_STEPS, RATIO_STEPS))
    cells.ravel()[found["cell"].to_numpy()] = found["n"].to_numpy()
    return cells


def mixture_weights(cells: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights of pair, word and equal share for each context frequency, by expectation-maximisation.

    One imagined token for each part keeps all weights above zero. A frequency
    without tokens takes the weights of the next lower one that has some.
    """
    ratio = 2.0 ** ((np.arange(RATIO_STEPS) - RATIO_ZERO) / 2)
    ratio[0] = 0.0
    parts = np.stack(np.broadcast_arrays(ratio[:, None], ratio[None, :], 1.0))
    weights = np.full((len(cells), 3), 1 / 3)
    for _ in range(rounds):
        mixed = weights[:, :, None, None] * parts
        expected = (mixed / mixed.sum(axis=1, keepdims=True) * cells[:, None]).sum(axis=(2, 3)) + 1.0
        weights = expected / expected.sum(axis=1, keepdims=True)
    has_tokens = cells.sum(axis=(1, 2)) > 0
    return weights[np.maximum.accumulate(np.where(has_tokens, np.arange(len(cells)), has_tokens.argmax()))]


def score_texts(
    docs: DataFrame, is_training: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    ``is_training`` says which rows the model learns from; a null counts as no.
    Words have A-Z in lower case, and every text ends with an end token.
    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of single words with 0.5 added to each count. Null and empty texts have the
    end token only. Repeated rows are scored and counted each. Other columns are
    not read, and an empty table gives no rows.
    """
    is_training = F.coalesce(is_training, F.lit(False))
    blocks = cut_lineage(text_blocks(docs, id_column, text_column, is_training))

    def sizes(batches: Iterator[pa.RecordBatch]):
        for row in (row for batch in batches for row in batch.to_pylist()):
            lengths, training = unpacked(row["lengths"], np.int32), unpacked(row["training"], np.int8) > 0
            yield {"tokens": [lengths.sum()], "used": [lengths[training].sum()], "texts": [training.sum()]}

    total = map_batches(blocks.select("training", "lengths"), "tokens bigint, used bigint, texts bigint", sizes).agg(
        F.sum("tokens"), F.sum("used"), F.sum("texts")
    ).first()
    n_all, n_tokens, n_texts = (value or 0 for value in total)
    bits = max(4, math.ceil(math.log2(1 + n_all / BUCKET_KEYS)))
    reply = F.collect_list(F.struct("bucket", "words", "pairs")).alias("replies")
    replies = corpus_counts(blocks, bits).groupBy("block").agg(reply, F.sum("n_types").alias("n_types"))
    # Tuning and scoring both read the answered blocks, so blocks and replies meet only once.
    answered = cut_lineage(blocks.join(replies, "block"))
    corpus = Corpus(n_tokens, answered.agg(F.sum("n_types")).first()[0] or 0, n_texts)
    weights = mixture_weights(tuning_cells(answered, corpus, bits))

    def work(batches: Iterator[pa.RecordBatch]):
        for block, words, pairs in _with_counts(batches, bits):
            n_texts = len(block.lengths)

            def by_text(values, owner=block.owner, n_texts=n_texts):
                return np.bincount(owner, weights=values, minlength=n_texts)

            context = np.where(block.context == 0, corpus.n_texts, words[block.context])
            single = words[block.tokens]
            mix = weights[_frequency_group(context)]
            chance = (
                mix[:, 0] * pairs[block.pair] / np.maximum(1, context)
                + mix[:, 1] * single / max(1, corpus.n_tokens)
                + mix[:, 2] / (corpus.n_types + 1)
            )
            base = (single + 0.5) / (corpus.n_tokens + 0.5 * (corpus.n_types + 1))
            yield {
                "id": [None if key == NO_ID else key for key in block.ids.tolist()],
                "n_tokens": block.lengths,
                "n_known": by_text(single > 0).astype(np.int64),
                "train_tokens": np.full(n_texts, corpus.n_tokens),
                "base_score": by_text(np.log10(base)),
                "score": by_text(np.log10(chance)),
            }

    schema = "id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    scored = map_batches(answered, schema, work)
    return scored.withColumnRenamed("id", id_column)
