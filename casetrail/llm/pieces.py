"""SentencePiece models of the merge (BPE) type: vocabulary, encoding, decoding.

A text is cut where no piece of the vocabulary can span the cut, and each
distinct part is encoded once per Python worker and remembered.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise, repeat
from operator import add

from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
#: Encoded parts that a worker remembers before it starts afresh; this bounds memory and changes no result.
REMEMBERED = 400_000
#: Parts longer than this, such as a line of a million dashes, need an agenda that scales.
LONG_PART = 1_000
NEVER = 1 << 31
#: Gaps between skipped merges when none is skipped.
NO_SKIPS = repeat(NEVER)
#: Space runs stay with the part that follows them; line feeds, tabs and their like stand alone.
PARTS = re.compile(r" *[^ \x00-\x0c]+| +|[\x00-\x0c]")


class PieceModel:
    """Vocabulary of a merge model, with spaces written as spaces.

    ``rank`` orders merges: lower first. ``ids`` are the ids of pieces, and
    ``output`` the UTF-8 bytes that each id decodes to.
    """

    def __init__(self, data: bytes):
        model = model_format.ModelProto()
        model.ParseFromString(data)
        normal = model.SentencePiece.NORMAL
        if model.trainer_spec.model_type != model.trainer_spec.BPE or model.normalizer_spec.precompiled_charsmap:
            raise ValueError("a merge model without character normalisation is needed")
        if model.normalizer_spec.remove_extra_whitespaces or not model.trainer_spec.byte_fallback:
            raise ValueError("a model that keeps white space and falls back to bytes is needed")
        self.dummy_prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self.ids = {p.piece.replace(SPACE, " "): k for k, p in enumerate(model.pieces) if p.type == normal}
        scores = {piece: -model.pieces[k].score for piece, k in self.ids.items()}
        order = {score: k for k, score in enumerate(sorted(set(scores.values())))}
        self.rank = {piece: order[score] for piece, score in scores.items() if len(piece) > 1}
        byte_ids = {int(p.piece[1:-1], 16): k for k, p in enumerate(model.pieces) if p.type == model.SentencePiece.BYTE}
        self.byte_ids = [byte_ids[b] for b in range(256)]
        self.output = [b""] * len(model.pieces)
        for piece, k in self.ids.items():
            self.output[k] = piece.encode()
        for b, k in byte_ids.items():
            self.output[k] = bytes([b])
        if any(" " in piece.lstrip(" ") or (len(piece) > 1 and re.search(r"[\x00-\x0c]", piece)) for piece in self.ids):
            raise ValueError("pieces that span a word start or a line are not supported")

    def parts(self, text: str) -> list[str]:
        """``text`` cut into parts that no merge spans."""
        return PARTS.findall(self.dummy_prefix + text) if text else []

    def merged(self, part: str, gaps: Iterator[int] = NO_SKIPS) -> tuple[list[str], list[int]]:
        """``part`` after merging, best rank first, leftmost first among equals; and the merges before, between and after skips.

        Candidate merges wait in an agenda. Each of ``gaps`` says how many are
        made before one is skipped. That one is not tried again, but its symbols
        may still merge with other neighbours.
        """
        if len(part) > LONG_PART:
            return self._merged_long(part, gaps)
        symbols, rank = list(part), self.rank.get
        agenda = list(map(rank, map(add, part, part[1:]), repeat(NEVER)))
        runs, made, gap = [], 0, next(gaps)
        while agenda and (order := min(agenda)) < NEVER:
            k = agenda.index(order)
            if made == gap:
                agenda[k] = NEVER
                runs.append(made)
                made, gap = 0, next(gaps)
                continue
            made += 1
            symbols[k] += symbols.pop(k + 1)
            del agenda[k]
            if k < len(agenda):
                agenda[k] = rank(symbols[k] + symbols[k + 1], NEVER)
            if k:
                agenda[k - 1] = rank(symbols[k - 1] + symbols[k], NEVER)
        return symbols, [*runs, made]

    def _merged_long(self, part: str, gaps: Iterator[int]) -> tuple[list[str], list[int]]:
        """The same with a heap for an agenda and linked symbols: its time hardly depends on the part's length."""
        symbols, rank = list(part), self.rank
        before, after = list(range(-1, len(part) - 1)), [*range(1, len(part)), -1]
        agenda = [(rank[a + b], k, a + b) for k, (a, b) in enumerate(pairwise(symbols)) if a + b in rank]
        heapq.heapify(agenda)
        runs, made, gap = [], 0, next(gaps)
        while agenda:
            order, k, pair = heapq.heappop(agenda)
            right = after[k]
            if right < 0 or not symbols[k] or symbols[k] + symbols[right] != pair:
                continue
            if made == gap:
                runs.append(made)
                made, gap = 0, next(gaps)
                continue
            made += 1
            symbols[k], symbols[right] = pair, ""
            after[k] = after[right]
            if after[k] >= 0:
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] >= 0 and (new := symbols[left] + symbols[after[left]]) in rank:
                    heapq.heappush(agenda, (rank[new], left, new))
        return [s for s in symbols if s], [*runs, made]

    def piece_ids(self, symbols: list[str]) -> list[int]:
        """Ids of merged symbols; a character outside the vocabulary becomes its bytes."""
        try:
            return list(map(self.ids.__getitem__, symbols))
        except KeyError:
            found = []
        for symbol in symbols:
            known = self.ids.get(symbol)
            found += [known] if known is not None else [self.byte_ids[b] for b in symbol.encode()]
        return found

    def decode(self, ids) -> str:
        """The text that ``ids`` stand for."""
        text = b"".join(map(self.output.__getitem__, ids)).decode()
        return text[len(self.dummy_prefix) :]


@lru_cache(maxsize=2)
def load_pieces(data: bytes) -> PieceModel:
    """The model in ``data`` (the content of a ``.model`` file), parsed once per process."""
    return PieceModel(data)
