"""Columns of whole numbers packed into binary values, and hashes of many words."""

from __future__ import annotations

import numpy as np
import xxhash
import zstandard

#: Words whose hashes a task remembers before it starts afresh.
REMEMBERED = 200_000


class WordHashes(dict):
    """64-bit hash of each word; filled as words are asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def spread(hashes: np.ndarray) -> np.ndarray:
    """``hashes`` with every bit spread over all others, so that the high bits can choose a bucket."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def packed(numbers: np.ndarray, rising: bool = True) -> bytes:
    """``numbers`` compressed, their bytes by significance; of ``rising`` ones, the differences between neighbours."""
    values = np.diff(numbers, prepend=numbers.dtype.type(0)) if rising else numbers
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def unpacked(data: bytes, kind: type, rising: bool = True) -> np.ndarray:
    """The numbers that :func:`packed` made ``data`` from."""
    columns = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    values = np.ascontiguousarray(columns.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if rising else values


def low_bytes(hashes: np.ndarray, width: int) -> bytes:
    """The ``width`` low bytes of each 64-bit hash."""
    return np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def from_low_bytes(parts: list[bytes], width: int) -> np.ndarray:
    """One array of 64-bit numbers from the results of :func:`low_bytes`."""
    narrow = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, width)
    wide = np.zeros((len(narrow), 8), np.uint8)
    wide[:, :width] = narrow
    return wide.view(np.uint64).ravel()
