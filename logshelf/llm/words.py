"""Words, shingles and their hashes, computed a whole text at a time with numpy."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_MASK = (1 << 64) - 1
_PIECE_BYTES = 1 << 20


def split_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space (space and bytes 9 to 13), as UTF-8; null has none."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def shingles(words: list[bytes], length: int) -> list[bytes]:
    """Space-joined runs of ``length`` words, repeats included; a shorter text is one shingle, an empty one none."""
    if len(words) <= length:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(length)))))


def byte_pieces(data: bytes, separator: bytes, size: int = _PIECE_BYTES) -> Iterator[bytes]:
    """Parts of about ``size`` bytes that end at a separator, so that long texts are handled a part at a time."""
    start = 0
    while start < len(data):
        end = data.find(separator, start + size)
        end = len(data) if end < 0 else end + len(separator)
        yield data[start:end]
        start = end


def hashes(items: list[bytes], seed: int = 0) -> np.ndarray:
    """XXH64 of each item as unsigned 64-bit integers."""
    return np.fromiter(map(xxhash.xxh64_intdigest, items, repeat(seed)), np.uint64, len(items))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * np.uint64(_MULTIPLIERS[0])
    return x ^ (x >> np.uint64(32))


@functools.lru_cache(maxsize=64)
def _power_table(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, from tables kept in a few sizes."""
    return _power_table(base, max(1 << 12, 1 << max(n - 1, 1).bit_length()))[:n]


class SpanHasher:
    """Hashes of any spans of a sequence, each in constant time.

    A span's value is the polynomial of its elements modulo 2^64, so it depends on the
    elements and their order alone, not on where the span stands. Elements should be well mixed.
    ``which`` (0 or 1) picks one of two independent hashes.
    """

    def __init__(self, elements: np.ndarray, which: int = 0):
        base, n = _MULTIPLIERS[which], len(elements)
        self._inverse = _powers(pow(base, -1, _MASK + 1), n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(elements * _powers(base, n), out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the elements from each start up to, not including, each end."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


# Bytes that part words, by default: ASCII white space.
_TO_SPACE = bytes(0x20 if b in range(0x09, 0x0E) else b for b in range(256))


def word_hashes(text: str | None, to_space: bytes = _TO_SPACE) -> np.ndarray:
    """XXH64 of each word of a text, in order, a part of a long text at a time.

    Words are parted by the UTF-8 bytes that the table ``to_space`` turns into spaces; by default they are those of
    ``split_words``.
    """
    data = text.encode("utf-8", "surrogatepass").translate(to_space) if text else b""
    return np.concatenate([np.zeros(0, np.uint64), *(hashes(part.split()) for part in byte_pieces(data, b" "))])
