"""Merge many parts of texts at once, skipping merges by a keyed hash.

Parts of similar length are the rows of a matrix of symbols. Each pass takes the
best pair of every row and merges it, or skips it when the row's draw says so.
Every skip follows from the key of the part, its place in the text included, so
each occurrence of a word is cut in its own way and reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count

import numpy as np

from casetrail.llm.pieces import NO_SKIPS, PieceModel

#: Parts up to these lengths share a matrix; longer ones are merged one by one.
WIDTHS = (4, 8, 12, 16, 24, 32, 64)
#: Rows of one matrix, few enough for a processor's cache.
MATRIX_ROWS = 16_384
NO_PAIR = np.int32(2**31 - 1)
NO_GAP = np.int64(1 << 40)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """The output step of the SplitMix64 generator: spreads 64-bit keys over all numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def merge_gaps(keys: np.ndarray, skips, dropout: float) -> np.ndarray:
    """Merges that a part makes after so many ``skips`` before it skips the next one, each being skipped with ``dropout``."""
    if not dropout:
        return np.full(len(keys), NO_GAP)
    drawn = (mixed(keys + np.asarray(skips, dtype=np.uint64) * GOLDEN) >> np.uint64(11)) * 2.0**-53
    with np.errstate(divide="ignore"):
        return (np.log1p(-drawn) / np.log1p(-dropout)).astype(np.int64)


def gaps_of(key: np.uint64, dropout: float) -> Iterator[int]:
    """All gaps of one part in turn."""
    if not dropout:
        return NO_SKIPS
    blocks = (np.arange(k, k + 64) for k in count(0, 64))
    return chain.from_iterable(merge_gaps(np.full(64, key), block, dropout).tolist() for block in blocks)


class Ragged:
    """Arrays of ids of different lengths, laid end to end; ``merges`` has how many merges made each."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, merges: np.ndarray):
        self.ids, self.lengths, self.merges = ids, lengths, merges
        self.starts = np.cumsum(lengths) - lengths

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The ids of ``rows``, end to end."""
        lengths = self.lengths[rows]
        ends = np.cumsum(lengths)
        return self.ids[np.repeat(self.starts[rows] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]

    def joined(self, *others: Ragged) -> Ragged:
        """These rows and then those of ``others``."""
        every = (self, *others)
        return Ragged(*(np.concatenate([getattr(r, name) for r in every]) for name in ("ids", "lengths", "merges")))


NOTHING = Ragged(*(np.zeros(0, dtype=t) for t in (np.int32, np.int64, np.int64)))


class PartMerger:
    """Merges parts under one model.

    Symbols are piece ids, or from ``first_code`` on the code points of characters
    that are no piece.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self.first_code = len(model.output)
        self.padding = self.first_code + 0x110000
        self.by_code = np.arange(self.first_code, self.padding, dtype=np.int32)
        for piece, k in model.ids.items():
            if len(piece) == 1:
                self.by_code[ord(piece)] = k
        self.byte_ids = np.array(model.byte_ids, dtype=np.int32)
        symbol = {c: int(self.by_code[ord(c)]) for piece in model.rank for c in piece} | model.ids
        pairs = sorted(
            (self._key(symbol[piece[:k]], symbol[piece[k:]]), order, model.ids[piece])
            for piece, order in model.rank.items()
            for k in range(1, len(piece))
            if piece[:k] in symbol and piece[k:] in symbol
        )
        self.pairs = np.array([pair for pair, _, _ in pairs])
        self.orders, self.joined = (np.array([p[k] for p in pairs], dtype=np.int32) for k in (1, 2))
        # Most ranks belong to one piece. Where several share one, such as runs of spaces, the pair tells which is made.
        self.made = np.full(max(model.rank.values()) + 1, -1, dtype=np.int32)
        self.made[list(model.rank.values())] = [model.ids[piece] for piece in model.rank]
        ranks, uses = np.unique(list(model.rank.values()), return_counts=True)
        self.made[ranks[uses > 1]] = -1

    def _key(self, left, right):
        return left * (self.padding + 1) + right

    def _order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_PAIR if no piece is made of it."""
        key = self._key(left.astype(np.int64), right)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.orders[at], NO_PAIR)

    def _made(self, best: np.ndarray, grid: np.ndarray, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The piece that each of ``rows`` makes of its symbols ``at`` and after."""
        made = self.made[best]
        shared = made < 0
        if shared.any():
            rows, at = rows[shared], at[shared]
            made[shared] = self.joined[np.searchsorted(self.pairs, self._key(grid[rows, at].astype(np.int64), grid[rows, at + 1]))]
        return made

    def _merge_matrix(self, symbols: np.ndarray, lengths: np.ndarray, keys: np.ndarray, dropout: float) -> Ragged:
        """Parts of ``lengths``, whose ``symbols`` lie end to end, after merging."""
        columns = np.arange(lengths.max())
        # One more column that stays empty, so that rows can move up from the right.
        grid = np.full((len(lengths), len(columns) + 1), self.padding, dtype=np.int32)
        grid[:, :-1][columns < lengths[:, None]] = symbols
        orders = np.full_like(grid, NO_PAIR)
        orders[:, :-1] = self._order(grid[:, :-1], grid[:, 1:])
        merged, merges = np.empty_like(grid), np.zeros(len(lengths), dtype=np.int64)
        rows, skips, gaps = np.arange(len(lengths)), np.zeros(len(lengths), dtype=np.uint64), merge_gaps(keys, 0, dropout)
        while len(rows):
            at = orders.argmin(axis=1)
            best = orders[np.arange(len(rows)), at]
            going = best != NO_PAIR
            if not going.all():
                merged[rows[~going]] = grid[~going]
                rows, grid, orders, keys, skips, gaps, at, best = (
                    x[going] for x in (rows, grid, orders, keys, skips, gaps, at, best)
                )
            skipped = gaps == 0
            gaps -= 1
            if skipped.any():
                orders[skipped, at[skipped]] = NO_PAIR
                skips[skipped] += np.uint64(1)
                gaps[skipped] = merge_gaps(keys[skipped], skips[skipped], dropout)
            here = np.flatnonzero(~skipped)
            made = self._made(best[here], grid, here, at[here])
            stays = columns <= np.where(skipped, len(columns), at)[:, None]
            for table in (grid, orders):
                table[:, :-1] = np.where(stays, table[:, :-1], table[:, 1:])
            at = at[here]
            merges[rows[here]] += 1
            grid[here, at] = made
            orders[here, at] = self._order(grid[here, at], grid[here, at + 1])
            here, at = here[at > 0], at[at > 0]
            orders[here, at - 1] = self._order(grid[here, at - 1], grid[here, at])
        is_symbol = merged != self.padding
        return self._with_bytes(merged[is_symbol], is_symbol.sum(axis=1), merges)

    def _with_bytes(self, symbols: np.ndarray, lengths: np.ndarray, merges: np.ndarray) -> Ragged:
        """The ids of ``symbols``; characters that are no piece become their bytes."""
        strange = symbols >= self.first_code
        if strange.any():
            characters = (symbols[strange] - self.first_code).astype("<u4").tobytes().decode("utf-32-le")
            sizes = np.ones(len(symbols), dtype=np.int64)
            sizes[strange] = [len(c.encode()) for c in characters]
            lengths = np.add.reduceat(sizes, np.cumsum(lengths) - lengths)
            symbols = np.repeat(symbols, sizes)
            symbols[np.repeat(strange, sizes)] = self.byte_ids[np.frombuffer(characters.encode(), dtype=np.uint8)]
        return Ragged(symbols, lengths, merges)

    def _merge_long(self, part: str, key: np.uint64, dropout: float) -> Ragged:
        symbols, runs = self.model.merged(part, gaps_of(key, dropout))
        ids = np.array(self.model.piece_ids(symbols), dtype=np.int32)
        return Ragged(ids, np.array([len(ids)]), np.array([sum(runs)]))

    def merge(self, parts: list[str], keys: np.ndarray | None = None, dropout: float = 0.0) -> Ragged:
        """Ids of each of ``parts``, none of them empty, merged best rank first and leftmost first among equals.

        Each candidate merge is skipped with probability ``dropout``. It is not
        tried again, but its symbols may still merge with other neighbours.
        """
        keys = np.zeros(len(parts), dtype=np.uint64) if keys is None else keys
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        codes = np.frombuffer("".join(parts).encode("utf-32-le"), dtype=np.uint32)
        symbols = Ragged(self.by_code[codes], lengths, lengths)
        width = np.searchsorted(WIDTHS, lengths)
        taken, results = [], [NOTHING]
        for k in range(len(WIDTHS)):
            alike = np.flatnonzero(width == k)
            for rows in (alike[at : at + MATRIX_ROWS] for at in range(0, len(alike), MATRIX_ROWS)):
                taken.append(rows)
                results.append(self._merge_matrix(symbols.take(rows), lengths[rows], keys[rows], dropout))
        for row in np.flatnonzero(width == len(WIDTHS)):
            taken.append([row])
            results.append(self._merge_long(parts[row], keys[row], dropout))
        every = Ragged.joined(*results)
        places = np.argsort(np.concatenate([[], *taken]))
        return Ragged(every.take(places), every.lengths[places], every.merges[places])
