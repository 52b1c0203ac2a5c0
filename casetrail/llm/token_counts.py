"""Count the SentencePiece tokens of texts by merging many words at once.

Distinct parts of the texts are laid end to end in flat arrays. Each pass finds
the lowest-ranked adjacent pair of every part and merges it in all parts
together; the symbols that survive are the tokens.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.llm.pieces import LONG_PART, REMEMBERED, SPACE, PieceModel, load_pieces

NO_MERGE = np.int32(2**31 - 1)


class PieceCounter:
    """Token counts under one model; counts of parts are remembered between calls."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.known: dict[str, int] = {}
        pieces = list(model.rank)
        characters = sorted({c for piece in model.ids for c in piece})
        symbols = characters + pieces
        self.symbol = {s: k for k, s in enumerate(symbols)}
        # One more symbol for each length in bytes that a character outside the vocabulary can have.
        self.size = len(symbols) + 4
        self.by_code = np.full(0x110000, len(symbols) + 3, dtype=np.int64)
        for k, end in enumerate((0x80, 0x800, 0x10000)[::-1]):
            self.by_code[:end] = len(symbols) + 2 - k
        self.by_code[[ord(c) for c in characters]] = range(len(characters))
        self.tokens = np.ones(self.size, dtype=np.int64)
        self.tokens[[self.symbol[c] for c in characters if c not in model.ids]] = [
            len(c.encode()) for c in characters if c not in model.ids
        ]
        self.tokens[len(symbols) :] = [1, 2, 3, 4]
        pairs = sorted(
            (self.symbol[p[:k]] * self.size + self.symbol[p[k:]], model.rank[p], self.symbol[p])
            for p in pieces
            for k in range(1, len(p))
            if p[:k] in self.symbol and p[k:] in self.symbol
        )
        self.pairs, self.ranks, self.merged = (np.array(x, dtype=np.int64) for x in zip(*pairs, strict=True))
        # A merge is steady if its symbol only takes part in later merges: then all its places can merge at once.
        own = np.full(self.size, -1, dtype=np.int64)
        own[[self.symbol[p] for p in pieces]] = [model.rank[p] for p in pieces]
        self.steady = np.ones(self.size, dtype=bool)
        for side in (self.pairs // self.size, self.pairs % self.size):
            self.steady[side[own[side] >= self.ranks]] = False

    def _found(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair of neighbours."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        hit = self.pairs[at] == key
        return np.where(hit, self.ranks[at], NO_MERGE), self.merged[at]

    def surviving(self, parts: list[str]) -> np.ndarray:
        """Number of tokens of each of ``parts``, none of them empty."""
        symbols = self.by_code[np.frombuffer("".join(parts).encode("utf-32-le"), dtype=np.uint32)]
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        counts = np.zeros(len(parts), dtype=np.int64)
        rank, merged = self._neighbours(symbols, owner)
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(owner))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            over = best == NO_MERGE
            np.add.at(counts, owner[over], self.tokens[symbols[over]])
            if over.any():
                stay = ~over
                symbols, owner, rank, merged, best = (x[stay] for x in (symbols, owner, rank, merged, best))
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == best)
            new_owner = np.diff(owner[hits], prepend=-1) > 0
            # Within a run of overlapping places, every second one merges.
            run_start = new_owner | (np.diff(hits, prepend=-2) > 1)
            in_run = np.arange(len(hits)) - np.maximum.accumulate(np.where(run_start, np.arange(len(hits)), 0))
            hits = hits[((in_run % 2 == 0) & self.steady[merged[hits]]) | new_owner]
            symbols[hits] = merged[hits]
            stay = np.ones(len(symbols), dtype=bool)
            stay[hits + 1] = False
            changed = np.zeros(len(symbols), dtype=bool)
            changed[hits] = True
            symbols, owner, rank, merged, changed = (x[stay] for x in (symbols, owner, rank, merged, changed))
            changed[:-1] |= changed[1:]
            again = np.flatnonzero(changed)
            rank[again], merged[again] = self._neighbours(symbols, owner, again)
        return counts

    def _neighbours(self, symbols, owner, at=None) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each place (or those ``at``) with the next one of the same part."""
        at = np.arange(len(symbols)) if at is None else at
        following = np.minimum(at + 1, len(symbols) - 1)
        rank, merged = self._found(symbols[at], symbols[following])
        rank[(owner[at] != owner[following]) | (at == following)] = NO_MERGE
        return rank, merged

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text, as the SentencePiece library counts them."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cut = [self.model.parts(text.replace(SPACE, " ")) for text in texts]
        new = {part for parts in cut for part in parts if part not in self.known}
        # Every pass goes over whole parts, so the rare very long ones are merged one by one instead.
        long = {part for part in new if len(part) > LONG_PART}
        self.known.update((part, len(self.model.piece_ids(self.model.merged(part)[0]))) for part in long)
        if short := list(new - long):
            self.known.update(zip(short, self.surviving(short).tolist(), strict=True))
        return [sum(map(self.known.__getitem__, parts)) for parts in cut]


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(load_pieces(model))


#: Characters of text that are cut into parts at a time.
GROUP_CHARS = 4 << 20


def count_tokens(docs: DataFrame, model: bytes, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` (bigint), the number of tokens of each whole text.

    ``model`` is the content of a SentencePiece ``.model`` file of merge type.
    No begin or end token is counted, and names of special tokens inside a text
    are ordinary text. A null text counts as empty and has none.
    """

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter, counts, group, held = _counter(model), [], [], 0
        for text in texts:
            group.append(text.as_py() or "")
            held += len(group[-1])
            if held >= GROUP_CHARS:
                counts += counter.count(group)
                group, held = [], 0
        return pa.array(counts + counter.count(group), type=pa.int64())

    return docs.withColumn("n_tokens", count(F.col(text_column).cast("string")))
