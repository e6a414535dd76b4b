"""Byte-level BPE encoding and decoding in linear time.

A rank file fixes the encoding: neighbouring pieces are merged in order of the rank of what they make. The same ids
come out of a search from left to right: take the longest token that matches, keep it if it is compatible with the
token before it, else try its next shorter prefix, and step back where none fits. Two tokens are compatible if merging
their joined bytes gives the two again; an encoding is right exactly if all its neighbours are compatible.

Short pieces, as words are, take few merges: these are made for thousands of pieces at once, one merge in each at a time.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
import sys
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.llm.chunks import ChunkEncoder, joined

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Contractions, words, numbers and other signs, each with one space before it, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MEMO_SIZE = 1 << 16
_PLAIN = re.compile(r"\S(?:[^ ]*\S)?")
# Pieces of more bytes are searched from left to right, each in linear time.
_SHORT_BYTES = 32
_NO_MERGE = 1 << 30
# Texts whose ids are held at once.
_TEXTS_AT_ONCE = 512


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def _byte_letters(piece: str) -> str:
    return piece if piece.isascii() else piece.encode("utf-8", "replace").decode("latin-1")


class ByteBPE:
    """Encoder and decoder for one rank table.

    Inside, one Latin-1 character stands for each byte, as the matcher works on strings.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._longest_token = max(map(len, ranks))
        self._matcher = ahocorasick.Automaton()
        for token in self.ranks:
            self._matcher.add_word(token, True)
        self._fit = functools.lru_cache(_MEMO_SIZE)(self._longest_fit)
        self._parts = functools.lru_cache(_MEMO_SIZE)(self._halves)

    def forget(self) -> None:
        """Free the memory of remembered decisions."""
        self._fit.cache_clear()
        self._parts.cache_clear()

    @functools.cached_property
    def _merges(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that make a token, as sorted ``left << 32 | right``, and what they make."""
        rank = self.ranks.get
        made = sorted((a << 32 | b, to) for token, to in self.ranks.items() for i in range(1, len(token))
                      if (a := rank(token[:i])) is not None and (b := rank(token[i:])) is not None)
        pairs, made = zip(*made, (1 << 62, _NO_MERGE))
        return np.array(pairs, np.int64), np.array(made, np.int64)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, or ``_NO_MERGE``."""
        pairs, made = self._merges
        wanted = left << 32 | right
        at = np.searchsorted(pairs, wanted)
        return np.where(pairs[at] == wanted, made[at], _NO_MERGE)

    def _merge(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of pieces that aren't tokens, by the merges in their order; one a piece in each pass."""
        data = np.frombuffer("".join(pieces).encode("latin-1"), np.uint8)
        ids = np.array([self.ranks.get(chr(b), -1) for b in range(256)], np.int64)[data]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = first = np.cumsum(sizes) - sizes
        place, result = np.arange(len(ids)), np.full(len(ids), -1, np.int32)
        last = np.zeros(len(ids), bool)
        last[starts + sizes - 1] = True
        makes = np.where(last, _NO_MERGE, self._merged(ids, np.roll(ids, -1)))
        while len(ids):
            best = np.minimum.reduceat(makes << 32 | np.arange(len(ids)), starts)
            going = best < _NO_MERGE << 32
            keep = np.repeat(going, sizes)
            result[place[~keep]] = ids[~keep]
            at, start = best[going] & 0xFFFFFFFF, starts[going]
            ids[at], last[at] = makes[at], last[at + 1]
            after = np.where(last[at], at, at + 2)
            makes[at] = np.where(last[at], _NO_MERGE, self._merged(ids[at], ids[after]))
            inner = at[at > start]
            makes[inner - 1] = self._merged(ids[inner - 1], ids[inner])
            keep[at + 1] = False
            ids, last, makes, place = ids[keep], last[keep], makes[keep], place[keep]
            sizes = sizes[going] - 1
            starts = np.cumsum(sizes) - sizes
        used = result >= 0
        ends = [0, *(4 * np.cumsum(np.add.reduceat(used, first, dtype=np.int64))).tolist()]
        packed = result[used].tobytes()
        return [packed[a:b] for a, b in zip(ends, ends[1:])]

    def _halves(self, token: str) -> list[str] | None:
        """The two parts whose merge completes a token; None if merging its bytes never makes it."""
        parts, none = list(token), len(self.ranks)
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, none), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == none:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _is_compatible(self, before: str, token: str) -> bool:
        """Whether no merge across the boundary comes before those that make the two tokens.

        Undoes the later of the two merges beside the boundary until single bytes are left. Of equal
        merges the left one comes first.
        """
        left, right, limit = before, token, len(self.ranks)
        while True:
            if left and self.ranks.get(left + right, limit) < limit:
                return False
            left_rank = self.ranks[left] if len(left) > 1 else -1
            right_rank = self.ranks[right] if len(right) > 1 else -1
            if left_rank == right_rank == -1:
                return True
            parts = self._parts(left if left_rank > right_rank else right)
            if parts is None:
                return False
            if left_rank > right_rank:
                left, limit = parts[1], left_rank
            else:
                right, limit = parts[0], right_rank + 1

    def _next_prefix(self, token: str) -> str:
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), "")

    def _longest_fit(self, before: str, match: str) -> str:
        """The longest token that begins ``match`` and is compatible with the token before; empty if there is none."""
        token = match if match in self.ranks else self._next_prefix(match)
        while token and not self._is_compatible(before, token):
            token = self._next_prefix(token)
        return token

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one match of the split pattern."""
        data = _byte_letters(piece)
        if data in self.ranks:
            return [self.ranks[data]]
        fit, matched, ahead = self._fit, self._matcher.longest_prefix, self._longest_token
        found, at, dead = [""], 0, set()
        while at < len(data):
            match = data[at:at + ahead]
            token = fit(found[-1], match[:matched(match)])
            while token and at + len(token) in dead:
                token = fit(found[-1], token[:-1])
            if token:
                found.append(token)
                at += len(token)
            else:  # nothing fits after what stands before, so that must not end here
                dead.add(at)
                at -= len(found.pop())
        return [self.ranks[t] for t in found[1:]]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of many matches of the split pattern, as packed 32-bit integers."""
        data = list(map(_byte_letters, pieces))
        found = [None if i is None else i.to_bytes(4, sys.byteorder) for i in map(self.ranks.get, data)]
        short = [n for n, ids in enumerate(found) if ids is None and 0 < len(data[n]) <= _SHORT_BYTES]
        for n, ids in zip(short, self._merge([data[n] for n in short]) if short else ()):
            found[n] = ids
        return [array("i", self.encode_piece(p)).tobytes() if ids is None else ids for p, ids in zip(pieces, found)]

    def split(self, text: str) -> list[str]:
        """Matches of the split pattern, which are encoded separately."""
        return self._pattern.findall(text)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; special tokens' names are ordinary text."""
        return [i for piece in self.split(text) for i in self.encode_piece(piece)]

    @functools.cached_property
    def words(self) -> tuple[pa.LargeBinaryArray, pa.LargeBinaryArray]:
        """For each id, its decimal number with a comma behind it, and the bytes that it stands for."""
        ids = range(max(self.tokens) + 1)
        return (pa.array([b"%d," % i for i in ids], pa.large_binary()),
                pa.array([self.tokens.get(i) for i in ids], pa.large_binary()))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def _codec(content: bytes) -> ByteBPE:
    """Codec of a rank file's content, built once per worker process."""
    return ByteBPE(parse_ranks(content))


def _read_ranks(ranks_path: str | None) -> bytes:
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def encode_text(text: Column, ranks_path: str | None = None) -> Column:
    """Token ids of a text column as ``array<int>``; null and empty texts have none.

    ``ranks_path`` is read where the query is built, by default from the folder ``TOKENIZER_DIR`` names.
    """
    content = _read_ranks(ranks_path)

    def task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(content)
        encoder = ChunkEncoder(codec.encode, plain=_PLAIN, split=codec.split, encode_many=codec.encode_pieces)
        try:
            for texts in batches:
                for start in range(0, len(texts), _TEXTS_AT_ONCE):
                    ids = encoder.ids_of(texts.slice(start, _TEXTS_AT_ONCE).to_pylist())
                    ends = np.cumsum([0, *map(len, ids)])
                    yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
        finally:  # worker processes outlive their tasks
            codec.forget()
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(task, "array<int>")(text)


def digest_ids(ids: Column, ranks_path: str | None = None) -> Column:
    """Count and SHA-256 of an id column, and SHA-256 of the bytes that the ids decode to."""
    content = _read_ranks(ranks_path)

    def batch(lists: pa.Array) -> pa.Array:
        codec, rows = _codec(content), []
        for start in range(0, len(lists), _TEXTS_AT_ONCE):
            part = lists.slice(start, _TEXTS_AT_ONCE)
            sizes = pc.fill_null(pc.list_value_length(part), 0).to_numpy()
            ends = np.cumsum([0, *sizes])
            values = part.flatten()
            numbers, tokens = (joined(words.take(values), ends) for words in codec.words)
            rows += [(n, hashlib.sha256(memoryview(ids.as_buffer())[:-1]).hexdigest(), hashlib.sha256(data.as_buffer()).hexdigest())
                     for n, ids, data in zip(sizes.tolist(), numbers, tokens)]
        n, of_ids, decoded = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(of_ids, pa.string()),
                                           pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.arrow_udf(batch, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")(ids)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for each row of ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", digest_ids(encode_text(F.col("text"))).alias("d")).select("doc_id", "d.*")


def tokenize(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             ranks_path: str | None = None) -> DataFrame:
    """Id, ``token_ids`` and ``n_tokens`` of every document."""
    encoded = docs.select(docs[id_col], encode_text(docs[text_col], ranks_path).alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids"))
