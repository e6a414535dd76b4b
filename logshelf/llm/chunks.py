"""Tokenization of whole texts from their distinct words.

Byte-level BPE tokenizers with the common split pattern never join a token across a single space that
stands between two non-space characters: the space always starts the next token. Texts can therefore be
cut there. The distinct chunks of many texts are parted into the pieces of the split pattern, the distinct pieces are
encoded unless they are remembered, and the texts' ids are put together from theirs by Arrow.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CUT = re.compile(r"(?<=\S) (?=\S)")
# A space at which a text must not be cut.
_JOINING_SPACE = re.compile(r" (?:(?=\s)|(?<=\s )|(?<=\A )|\Z)")
_NOTHING = re.compile(r"(?!)")
_CACHED_CHARS = 64
#: Memory that an encoder may use to remember pieces.
CACHE_BYTES = 64 << 20
_ENTRY_BYTES = 120


def cut(text: str | None) -> list[str]:
    """Chunks of a text without their leading space. The first has none, and is marked by a line break, with which
    no other chunk starts."""
    if not text:
        return []
    chunks = _CUT.split(text) if _JOINING_SPACE.search(text) else text.split(" ")
    chunks[0] = "\n" + chunks[0]
    return chunks


def joined(words: pa.LargeBinaryArray, ends: np.ndarray) -> pa.LargeBinaryArray:
    """Runs of words, each joined to one; ``ends`` holds 0 and the number of words up to the end of each run."""
    if not len(words):
        return pa.array([b""] * (len(ends) - 1), pa.large_binary())
    _, offsets, data = words.buffers()
    at = np.frombuffer(offsets, np.int64)[words.offset:][ends]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(at), data])


class ChunkEncoder(dict):
    """Token ids of texts, given a function that encodes a short text.

    Chunks that ``plain`` matches are parted by ``split``, a function that finds all pieces of a text that are encoded
    apart; others are encoded whole. Plain chunks neither start nor end with white space and hold no space.
    ``encode_many`` gives the packed 32-bit ids of many pieces at once; without it they are encoded one by one.

    Maps pieces to their packed ids, in two generations: when the younger has used up half of ``cache_bytes``, it
    becomes the older one, of which only pieces that are met again live on.
    """

    def __init__(self, encode: Callable[[str], list[int]], cache_bytes: int = CACHE_BYTES, plain: re.Pattern = _NOTHING,
                 split: Callable[[str], list[str]] = str.split,
                 encode_many: Callable[[list[str]], Iterable[bytes]] | None = None):
        super().__init__()
        self._encode, self._plain, self._split = encode, plain.fullmatch, split
        self._encode_many = encode_many or self._one_by_one
        self._half = cache_bytes // 2
        self._used = 0
        self._older: dict[str, bytes] = {}

    def _one_by_one(self, pieces: list[str]) -> list[bytes]:
        return [array("i", self._encode(p)).tobytes() for p in pieces]

    def _remember(self, piece: str, ids: bytes) -> None:
        if len(piece) > _CACHED_CHARS:
            return
        self._used += _ENTRY_BYTES + sys.getsizeof(piece) + len(ids)
        if self._used > self._half:
            self._older, self._used = dict(self), 0
            self.clear()
        self[piece] = ids

    def _ids(self, pieces: list[str], encode: Callable[[list[str]], Iterable[bytes]]) -> list[bytes]:
        """Packed ids of distinct pieces."""
        found = list(map(self.get, pieces))
        new = []
        for n in [n for n, ids in enumerate(found) if ids is None]:
            found[n] = self._older.get(pieces[n])
            if found[n] is None:
                new.append(n)
            else:
                self._remember(pieces[n], found[n])
        for n, ids in zip(new, encode([pieces[n] for n in new])):
            found[n] = ids
            self._remember(pieces[n], ids)
        return found

    def _chunk_ids(self, chunks: list[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Packed ids of distinct chunks in another order, and the place of each chunk in it."""
        is_plain = np.array([m is not None for m in map(self._plain, chunks)], bool)
        place = np.where(is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)) - 1
        others = [chunks[n] for n in np.flatnonzero(~is_plain)]
        whole = pa.array(self._ids([c[1:] if c[0] == "\n" else " " + c for c in others], self._one_by_one), pa.large_binary())
        if len(others) == len(chunks):
            return whole, place
        # Of the pieces of plain chunks, the first of each chunk starts with a space, and no other does.
        pieces = pa.array(self._split(" " + " ".join([chunks[n] for n in np.flatnonzero(is_plain)])), pa.large_string())
        first = np.flatnonzero(pc.starts_with(pieces, " ").to_numpy(zero_copy_only=False))
        pieces = pieces.dictionary_encode()
        ids = pa.array(self._ids(pieces.dictionary.to_pylist(), self._encode_many), pa.large_binary())
        return pa.concat_arrays([joined(ids.take(pieces.indices), np.append(first, len(pieces))), whole]), place

    def ids_of(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each whole text as 32-bit integers; null is an empty text."""
        parts = [cut(t) for t in texts]
        ends = np.cumsum([0, *map(len, parts)])
        chunks = pa.array(list(chain.from_iterable(parts)), pa.large_string()).dictionary_encode()
        del parts
        ids, place = self._chunk_ids(chunks.dictionary.to_pylist())
        whole = joined(ids.take(pa.array(place[chunks.indices.to_numpy()])), ends)
        return [np.frombuffer(t.as_buffer(), np.int32) if t.as_buffer().size else np.zeros(0, np.int32) for t in whole]

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of one whole text."""
        return self.ids_of([text])[0]
